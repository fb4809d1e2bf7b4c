"""Field-level quality reports on raw values that a load would drop, reject or fail to parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from starmart.functions.text import null_if_missing, strip_whitespace
from starmart.model.fields import Field
from starmart.model.layouts import SourceLayout
from starmart.operators.frames import any_of, create_local_df


def required_field_violations(
    raw_df: DataFrame, layout: SourceLayout, also_required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and required field that is ``missing`` or ``unreadable``."""

    def classify_problem(field: Field) -> Column:
        missing = when(null_if_missing(col(field.name)).isNull(), "missing")
        return (
            missing.when(field.value.isNull(), "unreadable")
            if field.kind.parse
            else missing
        )

    fields = [
        field
        for field in layout.fields
        if field.required or field.name in also_required
    ]
    incomplete_df = raw_df.filter(any_of(field.value.isNull() for field in fields))
    return _unpivot_field_problems(
        incomplete_df, layout, {field.name: classify_problem(field) for field in fields}
    )


def find_type_bound_violations(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Return one row per value that is ``too_long`` or ``out_of_range`` for its target column."""
    fields = [field for field in layout.fields if field.is_bounded]
    problems = {
        field.name: when(
            field.oversize, "out_of_range" if field.kind.is_number else "too_long"
        )
        for field in fields
    }
    return _unpivot_field_problems(
        raw_df.filter(any_of(field.may_be_oversize for field in fields)),
        layout,
        problems,
    )


def profile_fields(raw_df: DataFrame, layout: SourceLayout) -> DataFrame:
    """Return each field's missing, padded, distinct and unparseable counts and maximum length.

    A single scan counts each distinct value of each field, so checks run once per distinct value.
    """
    fields = layout.fields + layout.extras
    names = [field.name for field in fields]
    value_counts = (
        raw_df.unpivot([], names, "field_name", "text")
        .groupBy("field_name", "text")
        .count()
    )
    # Placeholders ensure that every field gets a row even if the table is empty.
    placeholders = create_local_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in names],
        "field_name string, text string, count bigint",
    )
    text = col("text")

    def count_when(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    parse_failure_counts = [
        when(
            col("field_name").isin(
                [field.name for field in fields if field.kind == kind]
            ),
            count_when(text.isNotNull() & kind.parse(text).isNull()),
        )
        for kind in dict.fromkeys(field.kind for field in fields if field.kind.parse)
    ]
    return (
        value_counts.unionByName(placeholders)
        .withColumn("text", null_if_missing(text))
        .groupBy(lit(layout.raw_table).alias("source_table"), "field_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(count_when(text.isNull())).alias("missing"),
            F.sum(count_when(strip_whitespace(text) != text)).alias("padded"),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
            F.sum(coalesce(*parse_failure_counts)).alias("unreadable"),
        )
    )


def _unpivot_field_problems(
    df: DataFrame, layout: SourceLayout, problems: dict[str, Column]
) -> DataFrame:
    """Return one row per record and field with a non-null problem."""
    field_checks = [
        struct(
            lit(name).alias("field_name"),
            problem.alias("problem"),
            col(name).alias("text"),
        )
        for name, problem in problems.items()
    ]
    violations = F.filter(
        array(*field_checks), lambda check: check["problem"].isNotNull()
    )
    return (
        df.select(
            lit(layout.raw_table).alias("source_table"),
            col(layout.position).alias("record_pos"),
            inline(violations),
        )
        .withColumn("raw_value", null_if_missing(col("text")))
        .drop("text")
    )
