"""Column expressions for cleaning and matching strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring,
    when,
)

# Null markers that spreadsheet and dataframe tools write to CSV exports.
MISSING_TOKENS = (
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

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long interior runs.
_PADDING = r"(?U)^\s++|(?<!\s)\s++\z"


def is_present(text: Column) -> Column:
    """Check that the text is not a missing-value token. Null yields null (false in a filter)."""
    return ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(is_present(text), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. ``trim`` would only remove plain spaces."""
    return regexp_replace(text, _PADDING, "")


def strip_text(text: Column) -> Column:
    """Strip surrounding whitespace from a source field, returning null if it is missing."""
    return _clean_if_padded(text, strip_whitespace(text))


def clean_text(text: Column) -> Column:
    """Strip a source field, returning null if it is missing or equals ``nan`` after stripping."""
    return _clean_if_padded(text, nullif(strip_whitespace(text), lit("nan")))


def fold_text(text: Column) -> Column:
    """Normalize text for comparison by stripping surrounding whitespace and lowercasing."""
    return lower(strip_whitespace(text))


def prefixed_key(key: Column, prefix: str) -> Column:
    """Add a source prefix to a key so that person IDs from different sources never collide."""
    return concat(lit(prefix), key.cast("string"))


def too_long(text: Column, max_length: int) -> Column:
    """Check whether the text exceeds ``VARCHAR(max_length)``, ignoring trailing spaces."""
    return length(rtrim(text)) > max_length


def words(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of the letters a-z, preserving order."""
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if it is empty or there is no match."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def full_field_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match an entire field, allowing surrounding whitespace."""
    return rf"(?U)^\s*+{pattern}\s*+\z"


def _clean_if_padded(text: Column, cleaned: Column) -> Column:
    """Use ``cleaned`` only where the text may be padded, and return null for missing values.

    Most values start and end with visible ASCII, which is much cheaper to check than to clean.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_present(text), when(is_trimmed, text).otherwise(cleaned))
