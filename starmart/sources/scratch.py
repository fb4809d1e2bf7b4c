"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import threading
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.session import is_local
from starmart.sources.filesystem import Folder, OwnFolder

_folders_by_application: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)
_materialized_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (_scope.get() or _get_application_folder(spark)).new_child(label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, unless it is already materialized.

    This truncates the lineage, and the result survives executor loss. Unlike caching, it also
    gives the optimizer accurate size statistics and allows column pruning in later steps.
    """
    if df in _materialized_dfs:
        return df
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def materialize_with_summary(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the aggregates observed during the write."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Long-running jobs need this cleanup."""
    folder = _get_application_folder(spark).new_child("scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate results, invalidating DataFrames that read them."""
    with _lock:
        path = _folders_by_application.pop(spark.sparkContext.applicationId, None)
    if path:
        OwnFolder(spark, path).remove()


def _get_application_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folders_by_application:
            root = Folder(spark, _get_shared_root(spark))
            _folders_by_application[app_id] = root.new_child("starmart").path
        return Folder(spark, _folders_by_application[app_id])


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
