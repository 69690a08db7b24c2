"""Near-duplicate document detection with SimHash.

Texts that share most of their word shingles get 64-bit fingerprints with a small Hamming distance.
Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
)

from reelgrove.llm.columns import document_key, null_to_empty, named_struct
from reelgrove.llm.components import connected_components
from reelgrove.llm.hamming import HOT_BUCKET_THRESHOLD, find_hamming_edges
from reelgrove.operators.partitioning import lookup_join
from reelgrove.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance for a match, and hot bucket threshold."""

    shingle_words: int = 3
    max_distance: int = 3
    crowded_bucket: int = HOT_BUCKET_THRESHOLD


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all those ids are null. Null and empty texts have fingerprint 0 and are matched like
    any other. Texts are never truncated, duplicate rows are preserved, and empty input produces
    empty output.
    """
    members = _assign_components(docs, settings)
    groups = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id"), count("*").alias("size")
    )
    duplicate_groups = materialize(
        groups.filter(col("size") > 1).drop("size"), "groups"
    )
    joined = lookup_join(members, duplicate_groups, "root", "left", ["key"])
    component_id = coalesce("component_id", "key.doc_id").alias("component_id")
    return joined.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    sort_key = named_struct(is_unnamed=isnull("key.doc_id"), key=col("key"))
    canonical_keys = (
        _assign_components(docs, settings)
        .groupBy("root")
        .agg(F.min(sort_key)["key"].alias("key"))
    )
    keyed = docs.select(document_key("text").alias("key"), struct("*").alias("row"))
    # Spark drops most duplicate rows before this shuffle, and the join reuses its partitioning.
    numbered = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return (
        numbered.filter(col("copy") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text after lowercasing ASCII letters.

    A bit is 1 if it is set in the XXH64 of more than half of the space-joined shingles, including
    duplicates. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the ``root`` fingerprint of its component."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(t.as_py(), settings.shingle_words) for t in texts], pa.int64()
        )

    fingerprint = arrow_udf(compute_fingerprints, "bigint")(
        null_to_empty("text").cast("binary")
    )
    fingerprints = docs.select(
        document_key("text").alias("key"), fingerprint.alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    edges = find_hamming_edges(
        distinct_fingerprints, settings.max_distance, settings.crowded_bucket
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    joined = lookup_join(fingerprints, components, "fingerprint", "left", ["key"])
    return joined.withColumn("root", coalesce("root", "fingerprint"))
