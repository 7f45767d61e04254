"""Replay historical data through a streaming job to build the tables it would have produced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flawlake.session import is_local, scoped_settings
from flawlake.sources.files import FileSystem
from flawlake.sources.lake import Lake
from flawlake.streaming.landing import read_landing
from flawlake.streaming.runner import StreamConfig

StreamingJob = Callable[[Lake, DataFrame, StreamConfig], StreamingQuery]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def replay(
    lake: Lake,
    history_df: DataFrame,
    order_col: str,
    job: StreamingJob,
    num_deliveries: int = 3,
) -> None:
    """Split the rows into roughly equal deliveries by ``order_col``, then land and process each one in order.

    The job stops after every delivery and resumes from its checkpoint, like a scheduled stream.
    """
    if num_deliveries < 2:
        raise ValueError("A replay needs at least two deliveries")
    order_field = history_df.schema[order_col]
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        history_df.agg(
            F.percentile_approx(order_field.name, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    delivery_index = sum(
        (
            (F.col(order_field.name) > F.lit(bound).cast(order_field.dataType)).cast(
                "int"
            )
            for bound in bounds
        ),
        F.lit(0),
    )

    fs = FileSystem(lake.spark, lake.root)
    temp_dir = fs.new_folder(lake.root, "replay")
    staging_path = f"{temp_dir.path}/waiting"
    landing_path = f"{temp_dir.path}/landing"
    history_df.withColumn(
        "delivery", F.coalesce(delivery_index, F.lit(0))
    ).write.partitionBy("delivery").parquet(staging_path)
    with scoped_settings(lake.spark, _get_state_partition_settings(lake.spark)):
        for i in range(num_deliveries):
            if fs.exists(f"{staging_path}/delivery={i}"):
                fs.move(f"{staging_path}/delivery={i}", f"{landing_path}/{i}")
                stream_df = read_landing(lake.spark, landing_path, history_df.schema)
                job(
                    lake, stream_df, StreamConfig(f"{temp_dir.path}/checkpoint")
                ).awaitTermination()
    temp_dir.discard()


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """In local mode only, cap shuffle partitions at the core count, since extra ones just open more state stores."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        {
            _SHUFFLE_PARTITIONS_SETTING: str(
                min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), num_cores)
            )
        }
        if is_local(spark)
        else {}
    )
