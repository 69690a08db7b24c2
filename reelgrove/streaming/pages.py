"""Streaming classification of crawled pages."""

from pyspark.sql import DataFrame, SparkSession

from reelgrove.operators.classifier.trees import PageClassifier
from reelgrove.session import cached
from reelgrove.sources.incremental import IncrementalTable
from reelgrove.sources.lines import (
    filter_accepted,
    filter_rejected,
    clear_accepted_lines,
)
from reelgrove.sources.pages import parse_page_table
from reelgrove.streaming.feeds import StreamHandle, start_foreach_batch


def page_tables(spark: SparkSession, output: str) -> dict[str, IncrementalTable]:
    """Return the ``pages`` and ``quarantine`` tables written by :func:`classify_pages`."""
    schemas = {
        "pages": "line_id bigint, url string, prediction int, class_name string",
        "quarantine": "line_id bigint, line string, reason string",
    }
    return {
        name: IncrementalTable(spark, f"{output}/{name}", schemas[name])
        for name in schemas
    }


def classify_pages(
    pages: DataFrame, model: PageClassifier, output: str, every: str | None = None
) -> StreamHandle:
    """Append predictions to ``pages``, quarantining invalid pages and unseen categories."""
    tables = page_tables(pages.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified = model.classify(parse_page_table(batch_df)).drop("measures")
        with cached(clear_accepted_lines(classified)) as classified:
            tables["pages"].add(filter_accepted(classified), batch_id)
            tables["quarantine"].add(filter_rejected(classified), batch_id)

    return StreamHandle(
        start_foreach_batch(pages, output, process_batch, every), tables
    )
