"""Streaming deduplication without a watermark. Keys are retained indefinitely in Spark's checkpointed state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of tasks that the duplicates of a single key can be spread across.
_NUM_SALTS = 256


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Emit one full row per key, in the first batch containing that key. Non-key columns are not stored in state.

    Unlike an aggregation, ``dropDuplicates`` shuffles every row for a key to one task. To limit skew, deduplicate
    in two stages: first by key and a salt hashed from the ``origin`` columns, then by key alone.
    """
    salted_df = stream_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*origin), F.lit(_NUM_SALTS))
    )
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .dropDuplicates(list(keys))
        .drop("_salt")
    )
