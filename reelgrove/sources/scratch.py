"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage and gives the planner accurate
size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelgrove.session import is_local
from reelgrove.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named scratch directory that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark)}/reelgrove-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (tracked_dirs := _scoped_folders.get()) is not None:
        tracked_dirs.append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    tracked_dirs = []
    token = _scoped_folders.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for fs, hadoop_path in tracked_dirs:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return write_and_reload(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


class ScratchSlot:
    """Storage for a single scratch table that an iterative job replaces repeatedly."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._held: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous table, then delete that table."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialized = write_and_reload(df, path)
        if self._held:
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, self._held)
            fs.delete(hadoop_path, True)
        self._held = path
        return materialized


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelgrove-"))
    return sc.getCheckpointDir()
