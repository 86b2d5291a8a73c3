"""Salted lookup join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``, which must have one row per key.

    Rows are salted with a hash of ``salt_by``. Each lookup row is replicated only for the salts in use, so
    rare keys avoid needless replication and a hot key is spread over up to ``NUM_SALTS`` tasks.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("short")
    )
    replicated_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
