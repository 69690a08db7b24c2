"""Corpus queries over a directory of standard tables, as functions of ``(spark, data_dir)``.

Each query covers every row of its input table. Large outputs, such as texts and token ids, are
returned as digests so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from reelgrove.llm.main_text import extract_main_text
from reelgrove.llm.mixing import Mixture, plan_mix
from reelgrove.llm.packing import pack_documents, plan_steps
from reelgrove.llm.personal_data import find_pii
from reelgrove.llm.quality_classifier import score_quality, train_quality_model
from reelgrove.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from reelgrove.llm.repeated_passages import remove_repeated_passages
from reelgrove.llm.rule_ensemble import RuleEnsemble
from reelgrove.llm.secret_scan import BASE_PATTERNS, find_secrets
from reelgrove.llm.simhash import near_duplicate_groups
from reelgrove.llm.spans import format_spans
from reelgrove.llm.tokens import TextEncoder
from reelgrove.operators.partitioning import repartition_if_small
from reelgrove.sources.scratch import materialize

STANDARD_MIXTURE = Mixture(weights=(5, 2, 1))
HOLDOUT_MODULUS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs to parallelize expensive per-row work."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    )


def standard_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_documents(spark, data_dir), labels)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and the count for each base kind."""
    doc_spans = find_pii(read_documents(spark, data_dir))
    return _build_span_report(doc_spans, ["email", "ip", "card", "phone"])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the count for each base kind."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), list(BASE_PATTERNS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    plan = plan_mix(read_documents(spark, data_dir), STANDARD_MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte passages."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), standard_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its packed sequence, offset and training step."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, TextEncoder.from_file()).withColumn(
        "ids_crc32", crc32("ids")
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = materialize(pieces.select(*columns, "tier"), "pieces")
    steps = plan_steps(pieces).select("sequence_id", "step", "worker")
    return pieces.join(steps, "sequence_id").select(*pieces.columns, "step", "worker")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measures, failure bitmask and standard policy result."""
    return apply_policy(evaluate_rules(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "reasons",
        "policy_version",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"), ["page_id"])
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def _build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return doc_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
