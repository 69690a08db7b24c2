"""Shared test utilities."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def raise_on_nth_call(monkeypatch, target, name: str, call_number: int) -> None:
    """Patch a function to raise ``Stopped`` instead of running on the given call (1-based)."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def spy_on(monkeypatch, target, name: str) -> list[tuple]:
    """Wrap a function in a spy and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_infos = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    stages += [
        store.lastStageAttempt(i.stageId)
        for i in stage_infos
        if i and i.numCompletedTasks
    ]


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table without Spark and return its rows sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_lines(path: Path, lines, encoding: str = "utf-8") -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(path)


def read_output_lines(output_dir: str) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
