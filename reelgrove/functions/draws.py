"""Deterministic pseudo-random numbers in [0, 1), computed by hashing a seed and a row's keys.

Unlike ``rand`` and ``randomSplit``, they do not depend on how rows are stored or partitioned, so a
retried task or a restarted job produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value from the top 53 bits of the ``xxhash64`` of the seed and keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def portable_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value that can be reproduced outside Spark.

    Uses the first 32 bits of the MD5 digest of ``seed|key|...``.
    """
    digest = md5(concat_ws("|", lit(str(seed)), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
