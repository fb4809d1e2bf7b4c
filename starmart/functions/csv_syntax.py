"""Column expressions for parsing CSV.

Fields are comma-delimited and records end in LF or CRLF. A quoted field may contain commas, line
breaks and quotes escaped by doubling. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid a regex stack overflow on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines.

    The array ends with an empty string unless the text has an unterminated quote.
    """
    # Matches must be contiguous, so only a well-formed file produces the trailing empty match.
    return regexp_extract_all(text, lit(rf"\G(?:\r?\n)*+({_RECORD})(?:\r?\n|\z)"), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    pattern = rf'(?s)^"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def is_whole_record(line: Column) -> Column:
    """Check whether a line is a complete record with no unterminated quotes."""
    return ~line.contains('"') | line.rlike(rf"^{_RECORD}\z")


def header_columns(header: Column | str, names: list[str]) -> Column:
    """Return the zero-based index of each name's first match in the header, or -1 if absent."""
    return transform(
        lit(names), lambda name: array_position(header, name).cast("int") - 1
    )
