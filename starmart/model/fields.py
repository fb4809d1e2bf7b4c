"""Parsing, storage and validation rules for source fields."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, octet_length, substr

from starmart.functions import answers, numbers, text, times


@dataclass(frozen=True)
class FieldType:
    """A field's data type and conversion. ``convert`` maps the source text to the stored value.

    ``parse`` is set for numbers and timestamps, and returns null for malformed input.
    """

    data_type: str
    convert: Callable[[Column], Column]
    parse: Callable[[Column], Column] | None = None
    is_number: bool = False


def _make_numeric_type(data_type: str, parse: Callable[[Column], Column]) -> FieldType:
    return FieldType(data_type, parse, parse, is_number=True)


TEXT = FieldType("string", text.null_if_missing)
STRIPPED = FieldType("string", text.strip_text)
CLEANED = FieldType("string", text.clean_text)
DECIMAL = _make_numeric_type(numbers.DECIMAL_TYPE, numbers.to_decimal)
ROUNDED_INT = _make_numeric_type("int", numbers.to_rounded_int)
TRUNCATED_INT = _make_numeric_type("int", numbers.to_truncated_int)
AGREEMENT = FieldType("int", answers.agreement_score)
FLAG = FieldType("boolean", answers.yes_flag)
ORDER_TIME = FieldType("timestamp_ntz", times.to_order_time, times.to_order_time)
# These two are stored as raw strings and parsed at query time.
EVENT_TIME = FieldType("string", text.null_if_missing, times.to_event_time)
REVIEW_TIME = FieldType("string", text.null_if_missing, times.to_unix_seconds)


@dataclass(frozen=True)
class StoredColumn:
    """A column of a stored table. ``width`` is the maximum string length."""

    name: str
    data_type: str = "string"
    width: int | None = None


@dataclass(frozen=True)
class Field:
    """A source field: its raw column ``name``, its CSV ``header`` and its target column.

    Records with a missing or unparseable ``required`` field are excluded from the fact table.
    """

    name: str
    header: str
    kind: FieldType = TEXT
    width: int | None = None
    required: bool = False
    prefix: str = ""
    stored_as: str | None = None

    @property
    def stored(self) -> StoredColumn:
        """The warehouse column that holds this field."""
        return StoredColumn(
            self.stored_as or self.name, self.kind.data_type, self.width
        )

    @cached_property
    def value(self) -> Column:
        """The stored value, computed from the raw column."""
        value = self.kind.convert(col(self.name))
        return text.prefixed_key(value, self.prefix) if self.prefix else value

    def source_id(self, key: Column | str) -> Column:
        """Strip this field's prefix from a stored key to recover the source ID."""
        return substr(key, lit(len(self.prefix) + 1))

    @property
    def is_bounded(self) -> bool:
        """Whether the field has a maximum length or a numeric range limit."""
        return self.kind.is_number or self.width is not None

    @cached_property
    def may_be_oversize(self) -> Column:
        """An ``oversize`` pre-filter for bounded fields, with no parsing or false negatives."""
        if self.kind.is_number:
            return numbers.may_be_out_of_range(col(self.name))
        return octet_length(self.name) > self.width - len(self.prefix)

    @cached_property
    def oversize(self) -> Column:
        """Whether a bounded field's raw value is too long or out of range. False for null."""
        if self.kind.is_number:
            return self.value.isNull() & numbers.is_numeral(col(self.name))
        return text.too_long(self.value, self.width)
