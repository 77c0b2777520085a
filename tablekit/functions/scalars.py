"""Column expressions.  All are built-in Spark expressions: they run inside
whole-stage code generation on the JVM, with no Python in the row path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Tokeniser patterns, written for Java's regex engine so that "word
# characters" are Unicode letters, Unicode digits and underscore (the
# meaning of \w in Python 3), not ASCII only.
WORD = r"[\p{L}\p{N}_]+"
APOSTROPHE_WORD = r"[\p{L}\p{N}_']+"
INNER_APOSTROPHE_WORD = r"[\p{L}\p{N}_]+(?:'+[\p{L}\p{N}_]+)*"
LONG_ASCII_WORD = r"^[a-zA-Z]{5,}$"

TOKEN_MODES = ("word", "long", "apostrophe", "inner_apostrophe")


def tokens(col: ColumnOrName, mode: str = "word", lower: bool = False) -> Column:
    """Array of tokens of a text column.

    Modes:

    * ``word``: maximal runs of letters, digits and underscore;
    * ``long``: ``word`` tokens made only of five or more ASCII letters (a token
      with any other character is dropped whole), lower-cased;
    * ``apostrophe``: runs of word characters and apostrophes, lower-cased;
    * ``inner_apostrophe``: word runs joined by inner apostrophes (``don't``),
      so leading and trailing apostrophes are not part of a token.

    A null text gives a null array, which ``explode`` turns into no rows.
    """
    text = _c(col)
    if mode == "word":
        out = F.regexp_extract_all(text, F.lit(WORD), 0)
    elif mode == "long":
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        out = F.filter(words, lambda w: w.rlike(LONG_ASCII_WORD))
        lower = True
    elif mode == "apostrophe":
        out = F.regexp_extract_all(text, F.lit(APOSTROPHE_WORD), 0)
        lower = True
    elif mode == "inner_apostrophe":
        out = F.regexp_extract_all(text, F.lit(INNER_APOSTROPHE_WORD), 0)
    else:
        raise ValueError(f"unknown token mode {mode!r}; use one of {TOKEN_MODES}")
    if lower:
        out = F.transform(out, F.lower)
    return out


def leading_int(col: ColumnOrName) -> Column:
    """The integer before the first space (``'352 pages'`` gives 352); null if not an integer."""
    return F.split_part(_c(col), F.lit(" "), F.lit(1)).try_cast("int")


def join_text(cols: Sequence[ColumnOrName], sep: str = "") -> Column:
    """Concatenate strings, or the elements of one array column, with ``sep``; nulls are skipped."""
    cs = [_c(c) for c in cols]
    return F.concat_ws(sep, *cs)


def replace_all(col: ColumnOrName, pattern: str, repl: str) -> Column:
    """Replace every regex match."""
    return F.regexp_replace(_c(col), F.lit(pattern), F.lit(repl))


def first_item(col: ColumnOrName) -> Column:
    """First element of an array; null for a null or empty array."""
    return F.try_element_at(_c(col), F.lit(1))


def convert(col: ColumnOrName, dtype: str, lenient: bool = True) -> Column:
    """Cast between string, integer and float; ``lenient`` turns bad values into null."""
    c = _c(col)
    return c.try_cast(dtype) if lenient else c.cast(dtype)


def decimal_or_null(col: ColumnOrName, null_tokens: Sequence[str] = ("", "-", "NA")) -> Column:
    """Decimal text to double: after trimming, the null tokens and anything else (``NaN``, ``35.0d``) give null."""
    trimmed = F.trim(_c(col))
    readable = trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") & ~trimmed.isin(list(null_tokens))
    return F.when(readable, trimmed.try_cast("double"))


def parse_date(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse year-month-day text into a date; unreadable text gives null."""
    return F.try_to_date(_c(col), fmt)


def weekday_name(col: ColumnOrName) -> Column:
    """Full English weekday name of a date or timestamp (``Monday`` ... ``Sunday``)."""
    return F.date_format(_c(col), "EEEE")


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True division as a double, also for integers; null when dividing by zero."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def log_scale(col: ColumnOrName, base: float | str = "e") -> Column:
    """Logarithm with base e, 2 or 10 (or any positive base); null for values that are not positive."""
    c = _c(col)
    positive = c > 0
    if base in ("e", None):
        out = F.ln(c)
    elif base == 2:
        out = F.log2(c)
    elif base == 10:
        out = F.log10(c)
    else:
        out = F.log(float(base), c)
    return F.when(positive, out)


def json_fields(col: ColumnOrName, schema: str) -> Column:
    """Parse JSON text into a struct with the given DDL schema; absent fields give null."""
    return F.from_json(_c(col), schema, {"mode": "PERMISSIVE"})


def json_value_sum(col: ColumnOrName) -> Column:
    """Sum of the numeric top-level members of a JSON object, as a double.

    Members whose value is not a number (strings, booleans, null, arrays,
    objects) are ignored.  Null when the text is null, is not valid JSON, is
    not an object, names a member twice, or has no numeric member.  Parsing goes through Spark's
    VARIANT type, which keeps the JSON type of every member, so a quoted
    ``"3"`` is not mistaken for the number 3.
    """
    parsed = F.try_parse_json(_c(col))
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    numeric = F.filter(F.map_values(as_map), _is_numeric)
    total = F.aggregate(numeric, F.lit(0.0), lambda acc, x: acc + F.try_variant_get(x, "$", "double"))
    return F.when(F.size(numeric) > 0, total)


def _is_numeric(x: Column) -> Column:
    t = F.schema_of_variant(x)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def json_text(col: ColumnOrName) -> Column:
    """Serialise an array (flat or nested), map or struct as JSON text."""
    return F.to_json(_c(col))


def escape_regex(sep: str) -> str:
    """Regex matching ``sep`` literally (``split`` takes a pattern)."""
    return re.escape(sep)


def split_list(col: ColumnOrName, sep: str) -> Column:
    """Split a packed list on the literal separator ``sep``; pieces are not trimmed."""
    return F.split(_c(col), escape_regex(sep))


def nan_to_null(col: ColumnOrName) -> Column:
    """Turn NaN into null so that it neither counts nor poisons averages."""
    c = _c(col)
    return F.when(~F.isnan(c), c)
