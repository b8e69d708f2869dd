"""The flagship's single many-to-one join equals the row-level fan-out it replaces.

The fan-out form joins every offer to every emission rating of its brand, fills a missing
measure with the brand's rounded mean (or the global fallback when the brand has none), then
averages per offer group. Averaging a mix of the brand's values and its rounded mean rounds back
to that mean, and every offer of a group is repeated equally often, so the results agree.
"""

from __future__ import annotations

from carwash.functions import rules
from carwash.plans import catalogue, emissions
from carwash.plans import sqlparts as S
from helpers import assert_same_bag

M = emissions.MEASURES
_LENGTH = f"replace(c.longueur, {S.FFFD}, 'e')"

FANOUT_SQL = f"""WITH {S.LANDED_EMISSIONS}, {S.parsed_emissions('landed')}, {S.SHORTENED_EMISSIONS},
per_word AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in M)} FROM shortened GROUP BY split_part(modele_court, ' ', 1)
), global_means AS (
  SELECT {", ".join(f"{S.round_half_up(f'avg({m})', 2)} AS {m}" for m in M)} FROM per_word
), brand AS (
  SELECT marque, {", ".join(f"{S.round_half_up(f'avg({m})', 0)} AS {m}" for m in M)} FROM parsed GROUP BY marque
), {S.brand_correction('car_catalogue', "lower(trim(marque, ' '))", "marque IS NOT NULL AND marque <> 'marque'")},
offers AS (
  SELECT k.corrected AS marque, replace(lower(trim(c.nom, ' ')), 'copper', 'cooper') AS modele, {_LENGTH} AS longueur,
    c.couleur, c.nbplaces, c.nbportes,
    {catalogue._category_sql(_LENGTH, 'c.puissance', 'c.nbplaces', 'c.prix', rules.CATALOGUE_RULES, rules.CATALOGUE_DEFAULT)} AS categorie,
    c.puissance
  FROM car_catalogue c JOIN corrected k ON lower(trim(c.marque, ' ')) = k.spelling
  WHERE c.marque IS NOT NULL AND c.marque <> 'marque'
), fan AS (
  SELECT o.*, {", ".join(f"coalesce(p.{m}, b.{m}, {S.round_half_up(f'g.{m}', 0)}) AS f_{m}" for m in M)}
  FROM offers o LEFT JOIN parsed p ON o.marque = p.marque LEFT JOIN brand b ON o.marque = b.marque, global_means g
)
SELECT marque, modele, longueur, couleur, nbplaces, nbportes, categorie,
  {", ".join(f"{S.round_half_up(f'avg(f_{m})', 0)} AS {m}" for m in M)},
  {S.round_half_up('avg(puissance)', 0)} AS puissance
FROM fan GROUP BY marque, modele, longueur, couleur, nbplaces, nbportes, categorie"""


def test_single_join_equals_fanout_on_odd_rows(spark, odd_dir):
    assert_same_bag(catalogue.enrich_catalogue(spark, odd_dir), odd_dir, FANOUT_SQL)


def test_single_join_equals_fanout_at_small_scale(spark, small_dir):
    assert_same_bag(catalogue.enrich_catalogue(spark, small_dir), small_dir, FANOUT_SQL)
