"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement is in the ``sql`` directory next to its query, named for what it computes. It may
reference the raw tables and, by file name, other statements.
"""

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_WHITE_SPACE = r"[\t-\r\x85\pZ]"
_SQL_FRAGMENTS = {
    # Strings that are treated as missing values.
    "missing": (
        "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',"
        " '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
    ),
    "spaces": f"'{_WHITE_SPACE}+'",
    "padding": f"'^{_WHITE_SPACE}+|{_WHITE_SPACE}+$'",
    "numeral": rf"'^{_WHITE_SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITE_SPACE}*$'",
}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Render a statement with its dependencies as CTEs, so that it needs only the raw tables."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = Template(
            _SQL_FILES[cte_name].read_text(encoding="utf-8")
        ).safe_substitute(_SQL_FRAGMENTS)
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in _SQL_FILES and table not in sql_by_name:
                add_cte(table)
        sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
