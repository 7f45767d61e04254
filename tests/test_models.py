"""Models are evaluated on held-out advisories and labels."""

from __future__ import annotations
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from flawlake.functions.records import severity_label
from flawlake.jobs.derived import train_and_classify
from flawlake.operators.learning import train_classifier
from tests.brute_force.advisories import get_database_specific, get_cwe_ids
from tests.rows import Record, create_df


def get_severity_label(record: Record) -> str | None:
    label = get_database_specific(record, "severity").upper()
    return label if label in ("LOW", "MEDIUM", "HIGH", "CRITICAL") else None


def get_weakness_label(record: Record) -> str | None:
    return next(
        (cwe_id for cwe_id in get_cwe_ids(record)[:1] if isinstance(cwe_id, str)), None
    )


def advisory(
    record_id: int, summary: str | None, day: int, cwe_id: str = "CWE-1"
) -> Record:
    fields = {"summary": summary, "database_specific": {"cwe_ids": f'["{cwe_id}"]'}}
    return {
        "record_id": record_id,
        "id": f"ADV-{record_id}",
        "source": "Go",
        "load_date": date(2025, 2, day),
        **fields,
    }


def test_training_collects_one_aggregate_per_iteration(spark):
    train_df = spark.range(60, numPartitions=5).selectExpr(
        "array(string(id % 6)) AS words", "string(id % 3) AS label"
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    train_classifier(train_df)
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    result_stages = filter(
        None, (tracker.getStageInfo(max(job.stageIds)) for job in jobs)
    )
    assert {
        stage.numTasks
        for stage in result_stages
        if stage.name.startswith("treeAggregate")
    } == {1}


def test_saved_severity_model_feature_count_is_bounded_by_vocabulary_size(
    spark, tmp_path
):
    examples = [("remote code execution", "HIGH", 1), ("verbose log", "LOW", 1)] * 4 + [
        ("remote execution", "", 20)
    ]
    records = [
        advisory(record_id, summary, day)
        | {"database_specific": {"severity": severity}}
        for record_id, (summary, severity, day) in enumerate(examples)
    ]
    model_path = str(tmp_path / "model")
    predictions_df = train_and_classify(
        create_df(spark, "advisories", records),
        severity_label(),
        date(2025, 2, 15),
        model_path,
    )
    assert [row.predicted for row in predictions_df.collect()] == ["HIGH"]
    assert PipelineModel.load(model_path).stages[-1].numFeatures <= 5
