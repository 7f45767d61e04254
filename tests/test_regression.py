"""Sharded logistic regression matches MLlib without collecting model-sized results to the driver on each iteration."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession

from flawlake.operators import regression
from flawlake.operators.learning import train_classifier


def generate_noisy_examples(spark: SparkSession, num_classes: int) -> DataFrame:
    """Generate rows where features 1 to ``num_classes`` correlate with the label. Feature 0 is always set, 39 never."""
    rng, rows = random.Random(num_classes), []
    for label in rng.choices(
        range(num_classes), weights=range(1, num_classes + 1), k=200
    ):
        active_features = {
            0,
            *rng.sample(range(1, 39), 4),
            *([label + 1] if rng.random() < 0.7 else []),
        }
        rows.append(
            (float(label), SparseVector(40, dict.fromkeys(active_features, 1.0)))
        )
    return spark.createDataFrame(rows, ["class", "features"])


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Write Spark's event log to a folder for the jobs inside the block."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@pytest.mark.parametrize("classes", [2, 4])
def test_matches_mllib_with_multiple_shards_and_blocks(spark, monkeypatch, classes):
    monkeypatch.setattr(regression, "_WEIGHTS_PER_SHARD", 30)
    train_df = generate_noisy_examples(spark, classes).repartition(2)
    expected = LogisticRegression(
        labelCol="class", regParam=0.05, elasticNetParam=0.3, maxIter=12
    ).fit(train_df)
    with_empty_partition_df = train_df.union(
        spark.createDataFrame(spark.sparkContext.parallelize([], 1), train_df.schema)
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    actual = regression.fit_regression(
        with_empty_partition_df, penalty=0.05, lasso_share=0.3, passes=12
    )
    assert actual.coefficientMatrix.toArray() == pytest.approx(
        expected.coefficientMatrix.toArray(), abs=1e-9
    )
    assert actual.interceptVector.toArray() == pytest.approx(
        expected.interceptVector.toArray(), abs=1e-9
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_total_driver_result_size_is_close_to_model_size(spark, tmp_path):
    train_df = spark.range(2000, numPartitions=2).selectExpr(
        "transform(sequence(0, 19), word -> string(id * 10 + word)) AS words",
        "string(pmod(hash(id), 4)) AS label",
    )
    with event_log(spark, tmp_path):
        model = train_classifier(train_df).stages[-1]
    events = map(json.loads, (tmp_path / "events").read_text().splitlines())
    collected_bytes = sum(
        event["Task Metrics"]["Result Size"]
        for event in events
        if "Task Metrics" in event
    )
    assert model.numFeatures > 15_000
    assert 0 < collected_bytes < 4 * model.coefficientMatrix.toArray().nbytes
