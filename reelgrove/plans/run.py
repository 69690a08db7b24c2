"""Versioned output publishing and metrics reporting for batch job runs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from reelgrove.sources import files
from reelgrove.sources.scratch import write_and_reload
from reelgrove.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)


@dataclass
class JobRun:
    """A job run's output ``folder``, metrics ``report`` and output ``tables`` keyed by name.

    Setting ``withheld`` to a reason skips publishing and leaves the current version in place.
    """

    folder: str
    report: dict = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    withheld: str | None = None

    def path(self, name: str) -> str:
        """Return a path inside this run's output directory."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return the reloaded DataFrame."""
        self.tables[name] = write_and_reload(df, self.path(name))
        return self.tables[name]

    def write_per_file(self, metrics_df: DataFrame) -> None:
        """Write metrics by ``file_name`` to ``files`` and add the overall totals to the report."""
        overall_df = (
            self.write("files", metrics_df)
            .filter(isnull("file_name"))
            .drop("file_name")
        )
        self.note(**overall_df.first().asDict())

    def with_figures(self, table: str, **dtypes: str) -> DataFrame:
        """Return an output table with report metrics as literal columns of the given types."""
        metric_columns = {
            name: lit(self.report[name]).cast(dtypes[name]) for name in dtypes
        }
        return self.tables[table].withColumns(metric_columns)

    def note(self, **metrics) -> None:
        """Log metrics and record them for ``report.json``."""
        self.report.update(metrics)
        logger.info(", ".join(f"{name}={value}" for name, value in metrics.items()))


def current_run(spark: SparkSession, output: str) -> JobRun:
    """Return the directory and report of the current version of ``output``."""
    version_dir = VersionedOutput(spark, output).current()
    return JobRun(version_dir, files.read_json(spark, f"{version_dir}/report.json"))


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[JobRun]:
    """Stage a new version of ``output`` and publish it on success, unless the run is withheld."""
    versions = VersionedOutput(spark, output)
    run = JobRun(versions.new_folder())
    yield run
    files.write_json(spark, run.path("report.json"), run.report)
    if run.withheld:
        logger.warning("%s is not published: %s", run.folder, run.withheld)
    else:
        versions.mark_complete(run.folder)
        logger.info("Published %s", run.folder)
