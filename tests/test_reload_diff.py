"""Test the reload diff against row multisets."""

from collections import Counter
from datetime import date

from starmart.loads import queries
from starmart.loads.reload_diff import diff_rows
from starmart.loads.warehouse import SUBJECTS
from starmart.model.tables import FACT_APP_EVENTS
from starmart.operators.frames import create_local_df
from tests.oracle import assert_same_rows, run_sql, sql_records

TABLES = [table.name for subject in SUBJECTS for table in subject.tables]


def get_row_multiset(table: str, data_dir: str) -> Counter:
    if table == "fact_app_events":
        columns = ["user_id", *FACT_APP_EVENTS.column_names[1:]]
        return Counter(
            tuple(map(row.get, columns))
            for row in sql_records("typed_events", data_dir)
        )
    has_surrogate_key = table in ("dim_customer", "dim_time", "dim_user")
    return Counter(row[has_surrogate_key:] for row in run_sql(table, data_dir)[1])


def test_diff_pairs_duplicates_one_to_one_and_reports_old_and_new_values(
    spark, either_size
):
    old_rows = (
        [("a", None)] * 3
        + [("b", "x"), ("c", "x")]
        + [("hot", f"{n}") for n in range(6)]
    )
    new_rows = [("a", None), ("a", "y"), ("b", "x "), ("C", "x"), *[("hot", "z")] * 7]
    dfs = (
        create_local_df(spark, rows, "id string, value string")
        for rows in (old_rows, new_rows)
    )
    diff_df = diff_rows(*dfs, key="id").selectExpr("change", "old.*", "new.*")
    assert_same_rows(
        diff_df,
        [
            ("changed", "a", None, "a", "y"),
            ("removed", "a", None, None, None),
            ("changed", "b", "x", "b", "x "),
            ("removed", "c", "x", None, None),
            ("added", None, None, "C", "x"),
            *(("changed", "hot", f"{n}", "hot", "z") for n in range(6)),
            ("added", None, None, "hot", "z"),
        ],
    )
