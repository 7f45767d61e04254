"""General-purpose DataFrame helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 100_000


def empty_frame(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema_ddl}>>")))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown copies an ordinary column's expression into downstream filters, which would
    parse the same JSON again. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from each key's maximum row by ``order_by`` (nulls lowest), plus any extra aggregates.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    max_row = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_best")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys).agg(max_row, *agg_exprs).select(*keys, "_best.*", *aggregates)
    )


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets Spark split skewed partitions of ``left``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. A plain join next to an aggregation
    on the same keys shares its shuffle and is never split; a null-safe join always gets its own shuffles.
    Spark still broadcasts ``right`` if it is small enough.
    """
    right_key_names = {key: f"_right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), condition, how).drop(
        *right_key_names.values()
    )


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a step that greatly expands its input.

    The explicit partition count prevents AQE from coalescing small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def replicate_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, splitting large counts across tasks."""
    columns = [name for name in df.columns if name != count_col]
    chunks_df = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk)))
    )
    chunk_size = F.least(F.col(count_col) - F.col("_done"), F.lit(chunk)).cast("int")
    replicated_df = repartition_by_keys(chunks_df, *columns, "_done").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return replicated_df.select(*columns)
