"""Helpers for inspecting physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
