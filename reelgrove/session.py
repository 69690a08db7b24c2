"""Helpers for Spark session setup, caching and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SMALL_BATCH_BYTES = 2 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("reelgrove")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block, preserving its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Enable shuffle file cleanup after each query, for steps that materialize their results."""
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batch size for large rows so Python memory does not grow with partition size."""
    return session_settings(spark, {_BATCH_BYTES: str(SMALL_BATCH_BYTES)})


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, parallelism: int
) -> list:
    """Call ``func`` on each item in a thread pool so that their Spark jobs run concurrently.

    Results are returned in input order. The first failure cancels any calls not yet started.
    """

    def run_task(task):
        item, thread_target = task
        return thread_target(item)

    # Each item gets its own copy of the caller's local properties, which Spark mutates per query.
    tasks = [(item, inheritable_thread_target(spark)(func)) for item in items]
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(run_task, tasks))
