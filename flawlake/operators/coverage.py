"""Count the advisories whose intervals cover a version, using a sweep line instead of a range join.

Joining on package would pair every install of a popular package with all of its advisories. Instead,
the interval bounds and the versions to look up (probes) are sorted by ``position`` within each package,
and a running sum gives the number of advisories covering each position.
Positions are string sort keys in version order; see ``flawlake.functions.versions``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawlake.frames import skew_join, union_all
from flawlake.functions.versions import just_above
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.schema import ID

# Default counts: all advisories, and those whose interval ends at a fixed version.
ADVISORY_COUNTS = {"advisory_count": "true", "fixable_count": "end_kind = 'fixed'"}


def with_extent(intervals: DataFrame) -> DataFrame:
    """Derive ``start``, the exclusive ``stop`` and ``is_placed`` from the ``introduced_at`` and ``end_at`` positions.

    ``stop`` is null for open-ended intervals. ``is_placed`` is true if every specified bound has a position.
    """
    end_kind, end = F.col("end_kind"), F.col("end_at")
    start = F.when(F.col("introduced_version") == "0", "").otherwise(
        F.col("introduced_at")
    )
    return intervals.withColumns(
        {
            "start": start,
            "stop": F.when(end_kind == "last_affected", just_above(end)).otherwise(end),
            "is_placed": start.isNotNull() & ((end_kind == "open") | end.isNotNull()),
        }
    )


def compute_coverage(
    intervals: DataFrame,
    probes: DataFrame,
    partition_cols: Sequence[str],
    counts: Mapping[str, str] = ADVISORY_COUNTS,
) -> DataFrame:
    """Count the advisories covering the ``position`` of each interval bound and probe, per partition key.

    ``intervals`` is the output of ``with_extent``. ``counts`` maps output columns to SQL predicates; an
    advisory is counted if any of its covering intervals matches. ``fix`` is the smallest fixed version that
    ends an interval at the position. The result stays split into blocks, so it can be passed to
    ``with_running_aggregates`` again.
    """
    sweep_events = union_all(
        [
            _steps(intervals, partition_cols, counts),
            probes.select(*partition_cols, "position").dropna(),
        ]
    )
    positions = sweep_events.groupBy(*partition_cols, "position").agg(
        F.min("fix").alias("fix"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
    )
    blocks = split_into_blocks(positions, partition_cols, ["position"])
    return with_running_aggregates(
        blocks, partition_cols, ["position"], dict.fromkeys(counts, F.sum)
    )


def with_coverage_counts(
    probes: DataFrame,
    intervals: DataFrame,
    partition_cols: Sequence[str],
    counts: Mapping[str, str] = ADVISORY_COUNTS,
) -> DataFrame:
    """Add the counts from ``compute_coverage`` to each probe. Counts are null where ``position`` is null."""
    coverage = compute_coverage(intervals, probes, partition_cols, counts).select(
        *partition_cols, "position", *counts
    )
    filled_counts = {
        name: F.when(F.col("position").isNotNull(), F.coalesce(name, F.lit(0)))
        for name in counts
    }
    return (
        skew_join(probes, coverage, [*partition_cols, "position"], "left")
        .withColumns(filled_counts)
        .drop("position")
    )


def _steps(
    intervals: DataFrame, partition_cols: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Emit a row for each interval's start and stop, with the delta to apply to each count.

    Intervals of the same advisory may overlap, so a delta is nonzero only when the advisory's overlap depth
    changes to or from zero. Each window partition holds the bounds of a single record only.
    """
    start, stop = F.col("start"), F.col("stop")
    weight = (stop.isNull() | (start < stop)).cast("int")
    fix = F.when(F.col("end_kind") == "fixed", F.col("end_version"))
    advisory_window = (
        Window.partitionBy(ID, *partition_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_bound(position: Column, change: Column, fixed_version: Column) -> Column:
        return F.struct(
            position.alias("position"),
            change.alias("change"),
            fixed_version.alias("fix"),
        )

    def compute_delta(name: str) -> Column:
        change = F.when(F.col(name), F.col("change")).otherwise(0)
        depth = F.sum(change).over(advisory_window)
        return ((depth > 0).cast("int") - (depth - change > 0).cast("int")).alias(name)

    bounds = F.inline(
        F.array(
            build_bound(start, weight, F.lit(None)), build_bound(stop, -weight, fix)
        )
    )
    return (
        intervals.filter("is_placed")
        .select(
            ID,
            *partition_cols,
            *[F.expr(predicate).alias(name) for name, predicate in counts.items()],
            bounds,
        )
        .filter(F.col("position").isNotNull())
        .select(*partition_cols, "position", "fix", *map(compute_delta, counts))
    )
