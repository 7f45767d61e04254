"""Skew-tolerant running aggregates over groups of any size.

A window function processes a whole group in one task. Here the rows are first range-partitioned by
``(keys, order_by)`` into *blocks* of roughly equal size, so a large group spans many blocks. Each block
is scanned independently, starting from a carry row that holds the aggregate of the group's preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flawlake.frames import skew_join
from flawlake.sources.scratch import materialize

_BLOCK = "_block"
_CARRY = "_carry"


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign block IDs for ``with_running_aggregates``. Rows must be unique on ``keys`` and ``order_by`` combined.

    Range boundaries are sampled, so the result is materialized to give every reader the same blocks.
    """
    blocks = df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    return materialize(blocks, "blocks")


def with_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Replace each named column with its running aggregate per group, including the current row if ``inclusive``.

    Each aggregate function must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    If ``keys`` is empty, all rows form one group.
    """

    def build_running_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: aggregate(name).over(frame) for name, aggregate in aggregates.items()
        }

    sort_direction = F.desc if descending else F.asc
    cross_block_window = Window.partitionBy(*keys).orderBy(sort_direction(_BLOCK))
    carry_rows = (
        _find_boundary_groups(blocks, keys)
        .groupBy(*keys, _BLOCK)
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .withColumns(
            {_CARRY: F.lit(True), **build_running_columns(cross_block_window, -1)}
        )
        .dropna(how="all", subset=list(aggregates))
    )
    within_block_window = Window.partitionBy(*keys, _BLOCK).orderBy(
        F.desc_nulls_last(_CARRY), *map(sort_direction, order_by)
    )
    return (
        blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(build_running_columns(within_block_window, 0 if inclusive else -1))
        .filter(F.col(_CARRY).isNull())
        .drop(_CARRY)
    )


def _find_boundary_groups(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of groups that may span a block boundary.

    Only a block's last group can continue into the next, so there is one key per shuffle partition,
    few enough to broadcast.
    """
    if not keys:
        return blocks
    boundary_keys = F.broadcast(
        blocks.groupBy(_BLOCK)
        .agg(F.max(F.struct(*keys)).alias("last"))
        .select("last.*")
    )
    return skew_join(blocks, boundary_keys, keys, "left_semi")
