"""Shared pieces of the expected-result SQL (DuckDB dialect) that the jobs' SQL constants are built from.

Each statement runs over views named after the raw inputs and states what a job
returns, independently of how the Spark job computes it.
"""

from __future__ import annotations

from carwash.functions import presets


def sql_str(s: str) -> str:
    """A SQL string literal; U+FFFD is spelled ``chr(65533)`` so the SQL text stays plain."""
    parts = ["'" + p.replace("'", "''") + "'" for p in s.split(presets.REPLACEMENT_CHAR)]
    return "(" + " || chr(65533) || ".join(parts) + ")" if len(parts) > 1 else parts[0]


def sql_list(values) -> str:
    return "(" + ", ".join(sql_str(v) for v in values) + ")"


def nested_replace(expr: str, pairs) -> str:
    for old, new in pairs:
        expr = f"replace({expr}, {sql_str(old)}, {sql_str(new)})"
    return expr


FFFD = "chr(65533)"
NBSP = "chr(160)"

# Registration length class with U+FFFD repaired.
REG_LENGTH = f"replace(longueur, {FFFD}, 'e')"

# Emission ratings as a keyed store holds them: the highest id per marque_modele.
LANDED_EMISSIONS = """landed AS (
  SELECT * FROM emission_ratings
  QUALIFY row_number() OVER (PARTITION BY marque_modele ORDER BY id DESC) = 1
)"""


def parsed_emissions(source: str) -> str:
    modele = nested_replace(
        nested_replace("lower(trim(substr(marque_modele, strpos(marque_modele, ' ') + 1), ' '))", presets.EMISSION_ENCODING_REPAIRS),
        presets.EMISSION_MODEL_REWRITES,
    )
    return f"""parsed AS (
  SELECT id,
    lower(trim(split_part(marque_modele, ' ', 1), ' ')) AS marque,
    CASE WHEN strpos(marque_modele, ' ') > 0 THEN {modele} END AS modele,
    TRY_CAST(regexp_replace(trim(split_part(bonus_malus, '€', 1), ' '), '[^0-9-]', '', 'g') AS DOUBLE) AS bonus_malus,
    CAST(rejets_co2 AS DOUBLE) AS rejets_co2,
    TRY_CAST(replace(split_part(cout_energie, '€', 1), {NBSP}, '') AS DOUBLE) AS cout_energie
  FROM {source}
)"""


_WORD_KEY = "regexp_replace(lower(w), '^[()]+|[()]+$', '', 'g')"
_WS = presets.NON_SPACE_CLASS + "+"

SHORTENED_EMISSIONS = f"""w1 AS (
  SELECT *, regexp_extract_all(modele, '{_WS}') AS ws FROM parsed
), w2 AS (
  SELECT *, coalesce(list_position(list_transform(ws, lambda w: {_WORD_KEY} IN {sql_list(presets.MODEL_STOP_WORDS)}
      OR regexp_full_match({_WORD_KEY}, '{presets.ENGINE_TOKEN_PATTERN[1:-1]}')), true), 0) AS p1
  FROM w1
), w3 AS (
  SELECT *, CASE WHEN p1 > 0 THEN list_slice(ws, 1, p1 - 1) ELSE ws END AS kept FROM w2
), w4 AS (
  SELECT *, coalesce(list_position(list_transform(kept, lambda w: {_WORD_KEY} IN {sql_list(presets.MODEL_END_MARKERS)}), true), 0) AS p2
  FROM w3
), shortened AS (
  SELECT id, marque, modele, bonus_malus, rejets_co2, cout_energie,
    CASE WHEN modele IS NOT NULL THEN array_to_string(CASE WHEN p2 > 0 THEN list_slice(kept, 1, p2) ELSE kept END, ' ') END AS modele_court
  FROM w4
)"""

# Round half away from zero the way Spark does (decimal rounding of the shortest decimal form).
def round_half_up(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {scale}) AS DOUBLE)"


def brand_correction(spellings_source: str, spelling_expr: str, where: str = "TRUE") -> str:
    """Nearest emission brand within one edit; needs the ``parsed`` CTE (over landed rows)."""
    return f"""vocab AS (
  SELECT DISTINCT marque AS entry FROM parsed WHERE marque IS NOT NULL
), spell AS (
  SELECT DISTINCT {spelling_expr} AS spelling FROM {spellings_source} WHERE {where}
), dist AS (
  SELECT s.spelling, v.entry,
    levenshtein(replace(s.spelling, {FFFD}, chr(1)), replace(v.entry, {FFFD}, chr(1))) AS d
  FROM spell s CROSS JOIN vocab v
), best AS (
  SELECT spelling, entry, d FROM dist
  QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY d, entry) = 1
), corrected AS (
  SELECT s.spelling, CASE WHEN b.d <= 1 THEN b.entry ELSE s.spelling END AS corrected, CAST(b.d AS INTEGER) AS distance
  FROM spell s LEFT JOIN best b ON s.spelling IS NOT DISTINCT FROM b.spelling
)"""
