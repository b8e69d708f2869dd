"""Each rewrite, stop word and synonym, by an input and the result it must give.

The expected values are written out here and not taken from the library's constants. All inputs are
made up for these tests.
"""

from __future__ import annotations

import pytest

from carwash.functions import text as T
from carwash.operators import clean
from carwash.plans import emissions

PARSED_MODELS = {
    "ACME Copper S": "cooper s",
    "ACME three e- tense": "three e-tense",
    "ACME three 5p": "three ",
    "ACME eq two": "two",
    "ACME three 120 ah": "three ",
    "ACME nouvelle one": " one",
    "ACME nissan one": " one",
    "ACME one tfsi e 40": "one tfsie 40",
    "ACME rover range one": "range one",
    "ACME rover lwb": "rover",
    "ACME rover sport": "rover",
    "ACME rover swb": "rover",
    "ACME three xdrive": "three ",
    "ACME three combi": "three ",
    "ACME coupã©": "coupe",
    "ACME pãlio": "palio",
}
ENDS_BEFORE = """4matic active berline cabrio coupe crossback e-hybrid e-tense electric electrique hyb. hybrid hybride
moteur phev plug-in roadster s-phev se sportback sw tourer xdrive 1.6 1.6t 2.0ch 180ch 150kw 2t""".split()
ENDS_AFTER = "ev400 forfour t5 t6 t8".split()
STATUSES = {
    "Seule": "celibataire", "Seul": "celibataire", "C�libataire": "celibataire", "Divorcee": "divorce(e)",
    "Divorc�e": "divorce(e)", "Mari�(e) ": "marie(e)", "En Couple": "en couple", "": None, "?": None, "N/D": None,
}
SEXES = {
    "Femme": "F", "F�minin": "F", "F": "F", "Masculin": "M", "Homme": "M", "H": "M", "M": "M", " ": None, "?": None, "N/D": None,
}


def test_emission_model_rewrites(spark):
    rows = [(i, name, None, None, None) for i, name in enumerate(PARSED_MODELS)]
    df = spark.createDataFrame(rows, "id bigint, marque_modele string, bonus_malus string, rejets_co2 float, cout_energie string")
    got = [r.modele for r in emissions.parse_ratings(df).orderBy("id").collect()]
    assert dict(zip(PARSED_MODELS, got)) == PARSED_MODELS


def test_words_that_end_a_model_name(spark):
    expected = {f"one {w} two": "one" for w in ENDS_BEFORE} | {f"one {w} two": f"one {w}" for w in ENDS_AFTER} | {"one 16 two": "one 16 two"}
    df = spark.createDataFrame([(m,) for m in expected], "m string")
    assert dict(df.select("m", T.shorten_model_name("m")).collect()) == expected


@pytest.mark.parametrize(
    "canonical,known,expected",
    [(clean.canonical_family_status, clean.known_family_status, STATUSES), (clean.canonical_sex, clean.known_sex, SEXES)],
)
def test_synonyms(spark, canonical, known, expected):
    df = spark.createDataFrame([(v,) for v in expected], "raw string").withColumn("v", canonical("raw"))
    got = {r.raw: r.v for r in df.where(known("v")).collect()}
    assert got == {raw: v for raw, v in expected.items() if v is not None}
