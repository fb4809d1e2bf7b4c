"""Column expressions for parsing numbers from strings.

Strings are cast directly to decimal, because casting via double misrounds ties such as 1.005.
All parsers return null for non-numeric or out-of-range input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, regexp_replace, when

from starmart.functions.text import full_field_pattern, strip_whitespace

DECIMAL_TYPE = "decimal(10,2)"

_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_SMALL_INTEGER = r"^[0-9]{1,9}\z"
_PLAIN = r"^[0-9]++\.?+[0-9]*+\z"
_NUMERAL = full_field_pattern(rf"{_MANTISSA}(?:[eE][+-]?+[0-9]++)?+")
# Spark's cast treats 0e99 as an overflow and expands long exponents digit by digit.
_CASTABLE = full_field_pattern(rf"{_MANTISSA}(?:[eE][+-]?+0*[0-9]{{1,4}})?")
_ROUNDS_TO_ZERO = full_field_pattern(
    rf"(?:[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{5,}}+)"
)


def is_numeral(text: Column) -> Column:
    """Check whether the stripped text is an ASCII decimal with an optional sign and exponent."""
    return text.rlike(_NUMERAL)


def to_decimal(text: Column) -> Column:
    """Parse a string as a decimal with scale 2, rounding half away from zero."""
    return _castable_numeral(text).try_cast(DECIMAL_TYPE)


def to_rounded_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, rounding half away from zero."""
    return _castable_numeral(text).try_cast("decimal(10,0)").try_cast("int")


def to_truncated_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, truncating toward zero."""
    # Drop the fractional part first, because the cast would round up a long run of nines.
    truncated = regexp_replace(_castable_numeral(text), r"\.[0-9]*\z", ".0")
    fallback = truncated.try_cast("decimal(38,28)").try_cast("int")
    return when(text.rlike(_SMALL_INTEGER), text.try_cast("int")).otherwise(fallback)


def may_be_out_of_range(text: Column) -> Column:
    """Cheaply prefilter for overflow, which requires at least nine characters or an exponent."""
    return (octet_length(text) >= 9) | text.contains("e") | text.contains("E")


def _castable_numeral(text: Column) -> Column:
    """Return a string that is safe to cast to decimal, or null. The first branch is a fast path."""
    return (
        when(text.rlike(_PLAIN), text)
        .when(text.rlike(_ROUNDS_TO_ZERO), "0")
        .when(text.rlike(_CASTABLE), strip_whitespace(text))
    )
