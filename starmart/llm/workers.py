"""Executor Python worker setup: library distribution and Arrow batch size."""

import threading
import uuid
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap the Arrow batch size unless already configured.

    Batches are kept small because both the JVM and Python hold several off-heap copies of each.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the library sources and distribute them to every executor, once per application.

    Skipped if the library was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        )
        with ZipFile(zip_path, "x") as zip_file:
            for source in _PACKAGE.rglob("*.py"):
                zip_file.write(source, source.relative_to(_PACKAGE.parent))
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
