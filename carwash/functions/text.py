"""Text cleaning expressions. Every function maps Columns to a Column and runs inside the JVM.

Nothing here is a Python UDF: name shortening uses higher-order array functions, so whole-stage
code generation and predicate pushdown keep working around these expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carwash.functions import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: Column | str) -> Column:
    """Lower-case after trimming spaces (only U+0020, like SQL ``trim``)."""
    return F.lower(F.trim(_col(c)))


def upper_trim(c: Column | str) -> Column:
    """Upper-case after trimming spaces; the normal form of a plate."""
    return F.upper(F.trim(_col(c)))


def replace_chain(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, replace-all rewrites in order (no regex metacharacters involved)."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def repair_replacement_char(c: Column | str, letter: str = "e") -> Column:
    """Replace U+FFFD (a Latin-1 accent read as UTF-8) by a plain letter."""
    return F.replace(_col(c), F.lit(presets.REPLACEMENT_CHAR), F.lit(letter))


def split_head_tail(c: Column | str, sep: str = " ") -> tuple[Column, Column]:
    """Split at the first separator: (text before it, text after it or null when absent)."""
    parts = F.split(_col(c), sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def first_word(c: Column | str) -> Column:
    """Text before the first space, or the whole value when there is none."""
    return F.substring_index(_col(c), " ", 1)


def parse_signed_amount(c: Column | str, symbol: str = presets.EURO) -> Column:
    """Text before the currency symbol, digits and minus signs only, as a double.

    ``-6 000€ 1`` gives -6000 (the footnote digit after the symbol is ignored); ``-`` gives null.
    Decimal marks are dropped as well, so ``12,50€`` reads as 1250.
    """
    kept = F.regexp_replace(F.trim(F.substring_index(_col(c), symbol, 1)), r"[^0-9-]", "")
    return kept.try_cast("double")


def parse_grouped_amount(c: Column | str, symbol: str = presets.EURO) -> Column:
    """Text before the currency symbol with no-break spaces removed, as a double (null if invalid).

    Grouping by no-break spaces is understood; a decimal point survives; ordinary spaces inside the
    number make it invalid.
    """
    head = F.replace(F.substring_index(_col(c), symbol, 1), F.lit(presets.NBSP), F.lit(""))
    return head.try_cast("double")


def words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, any Unicode white space separating them."""
    return F.regexp_extract_all(_col(c), F.lit(presets.NON_SPACE_CLASS + "+"), 0)


def split_words(c: Column | str) -> Column:
    """Split on runs of Unicode white space (faster than matching the words themselves); a
    leading run yields one empty first token, which callers drop."""
    return F.split(_col(c), presets.WHITESPACE_CLASS + "+")


def _word_key(w: Column) -> Column:
    # Compared lower-cased with outer parentheses stripped, so "(180ch)" reads as "180ch".
    return F.regexp_replace(F.lower(w), r"^[()]+|[()]+$", "")


def shorten_model_name(
    c: Column | str,
    stop_words: Iterable[str] = presets.MODEL_STOP_WORDS,
    end_markers: Iterable[str] = presets.MODEL_END_MARKERS,
    engine_pattern: str = presets.ENGINE_TOKEN_PATTERN,
) -> Column:
    """Cut a model name down to its base model.

    Keeps the words before the first stop word or engine-size token, then keeps the words through
    the first end marker. Words are re-joined by single spaces in their original spelling. A null
    name stays null; a name whose first word stops gives the empty string.
    """
    stops = list(stop_words)
    markers = list(end_markers)
    ws = words(c)
    is_stop = F.transform(ws, lambda w: _word_key(w).isin(stops) | _word_key(w).rlike(engine_pattern))
    stop_at = F.array_position(is_stop, True)
    before_stop = F.when(stop_at > 0, F.slice(ws, F.lit(1), (stop_at - 1).cast("int"))).otherwise(ws)
    marker_at = F.array_position(F.transform(before_stop, lambda w: _word_key(w).isin(markers)), True)
    through_marker = F.when(marker_at > 0, F.slice(before_stop, F.lit(1), marker_at.cast("int"))).otherwise(
        before_stop
    )
    return F.when(_col(c).isNotNull(), F.array_join(through_marker, " "))


def contains_any(c: Column | str, markers: Iterable[str]) -> Column:
    """True when the text contains any of the markers; null text gives null."""
    out = None
    for m in markers:
        test = F.contains(_col(c), F.lit(m))
        out = test if out is None else (out | test)
    return out


def text_to_boolean(
    c: Column | str,
    true_spellings: Iterable[str] = presets.TRUE_SPELLINGS,
    false_spellings: Iterable[str] = presets.FALSE_SPELLINGS,
) -> Column:
    """Lenient text-to-boolean: known spellings (any case, trimmed) map to a boolean, the rest to null."""
    key = lower_trim(c)
    return F.when(key.isin(list(true_spellings)), F.lit(True)).when(key.isin(list(false_spellings)), F.lit(False))
