"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of
standard tables. Each result is materialized in the shared checkpoint directory and read back by the
next stage, so losing an executor recomputes at most part of one stage. All stages except the last
return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from reelgrove.llm.mixing import mix_sources
from reelgrove.llm.packing import pack_documents
from reelgrove.llm.personal_data import mask_pii
from reelgrove.llm.quality_classifier import filter_high_quality
from reelgrove.llm.queries import (
    STANDARD_MIXTURE,
    read_documents,
    standard_quality_model,
)
from reelgrove.llm.simhash import drop_near_duplicates
from reelgrove.llm.tokens import TextEncoder
from reelgrove.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    return filter_high_quality(docs, standard_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to a single row.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    Upsampled copies keep the original document id.
    """
    return mix_sources(docs, STANDARD_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments of packed sequences, treating null text as empty."""
    return pack_documents(docs, TextEncoder.from_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_masking", mask),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces no rows."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
