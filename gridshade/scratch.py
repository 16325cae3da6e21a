"""Per-run scratch space on storage that survives executor loss.

Each Spark application gets its own new folder under `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridshade.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the run's scratch space."""
    return f"{_get_run_folder(spark)}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder in the run's scratch space and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    storage = Storage(spark, folder)
    storage.filesystem.mkdirs(storage.hadoop_path(folder))
    try:
        yield folder
    finally:
        storage.filesystem.delete(storage.hadoop_path(folder), True)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to scratch space and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    broadcast exactly when it is small enough.
    """
    return write_through(frame, new_scratch_path(frame.sparkSession, purpose))


def materialize_with_count(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized = materialize(
        frame.observe(observation, F.count(F.lit(1)).alias("rows")), purpose
    )
    return materialized, observation.get["rows"]


def write_through(frame: DataFrame, path: str) -> DataFrame:
    """Like `materialize`, but overwrite `path`, which a streaming job can reuse across batches."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def clear(spark: SparkSession) -> None:
    """Delete the run's scratch space. DataFrames that read from it are unusable afterwards."""
    with _run_folders_lock:
        folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        storage = Storage(spark, folder)
        storage.filesystem.delete(storage.hadoop_path(folder), True)


def _get_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = (
                f"{get_checkpoint_folder(spark)}/gridshade-{uuid4().hex}"
            )
        return _run_folders[app_id]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder; fall back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="gridshade-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
