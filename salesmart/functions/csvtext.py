"""CSV line handling as native column expressions.

Landing files are kept as one row per text line.  These expressions split a
line into fields by CSV rules (comma separated; a field in double quotes may
hold commas, with ``""`` standing for a quote), recognise null tokens and tell
whether a field is a number — all inside the JVM, so they run in whole-stage
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a pandas CSV read treats as missing by default.  Compared as
# exact text after unquoting; the empty field is one of them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One CSV field after its separating comma: a quoted field, or anything up to the
# next comma.  Possessive, so that long fields need no room for backtracking.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# A number as pandas' numeric coercion accepts it: optional sign, digits with
# an optional fraction (or a bare fraction), an optional exponent; or inf.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def strip_carriage_return(text: Column) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(text, r"\r$", "")


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and turn ``""`` into ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """A line's fields as ``array<string>``, unquoted and untrimmed.

    An empty line gives one empty field.  A comma put in front of the line makes
    every field, an empty first one included, start after a comma.
    """
    line = F.concat(F.lit(","), strip_carriage_return(text))
    raw = F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def is_null_token(field: Column) -> Column:
    """True for an absent field or one of the null tokens."""
    return field.isNull() | field.isin(*NULL_TOKENS)


def is_number_text(field: Column) -> Column:
    """True when the trimmed text is a number (null for an absent field)."""
    t = F.trim(field)
    return t.rlike(_NUMBER_PATTERN) | t.rlike(_INFINITY_PATTERN)
