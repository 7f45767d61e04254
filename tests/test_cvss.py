"""Tests for CVSS scoring across every combination of base metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import functions as F

from flawlake.functions.cvss import cvss3_base_score, cvss4_base_score
from flawlake.plans.reports import cvss4_base_scores
from tests.brute_force.advisories import (
    CVSS3_WEIGHTS,
    cvss3_score,
    last_records,
    rating,
)
from tests.brute_force.documents import get_objects
from tests.rows import assert_rows_equal, evaluate

# Allowed values for each CVSS 4.0 base metric, ordered from most to least severe.
V4_VALUES = {
    "AV": "NALP",
    "AC": "LH",
    "AT": "NP",
    "PR": "NLH",
    "UI": "NPA",
    **dict.fromkeys(["VC", "VI", "VA", "SC", "SI", "SA"], "HLN"),
}
# Widely published CVSS 4.0 scores, keyed by metric values in V4_VALUES order.
V4_KNOWN_SCORES = {
    "NLNNNHHHHHH": 10.0,
    "NLNNNHHHNNN": 9.3,
    "NLPNNHHHNNN": 9.2,
    "NLNLNHHHNNN": 8.7,
    "NLNNNNNHNNN": 8.7,
    "NLNHNHHHNNN": 8.6,
    "LLNLNHHHNNN": 8.5,
    "LLNNAHHHNNN": 8.4,
    "NLPNNNNHNNN": 8.2,
    "NLPNPHHHNNN": 7.7,
    "LLPLNHHHNNN": 7.3,
    "NLNLNHNNNNN": 7.1,
    "NLNNNLNNNNN": 6.9,
    "NLNLNLLLNNN": 5.3,
    "NLNNANNNLLN": 5.1,
    "LLNLNLLLNNN": 4.8,
    "NLNNNNNNNNN": 0.0,
}


def build_vector(
    version: str, metrics: Mapping[str, object], values: Iterable[str]
) -> str:
    return "/".join(
        [
            f"CVSS:{version}",
            *(f"{name}:{value}" for name, value in zip(metrics, values, strict=True)),
        ]
    )


def test_all_v3_scores_match_exact_arithmetic(spark):
    vectors = [
        build_vector("3.1", CVSS3_WEIGHTS, values)
        for values in product(*CVSS3_WEIGHTS.values())
    ]
    assert evaluate(spark, cvss3_base_score(F.col("x")), vectors) == list(
        map(cvss3_score, vectors)
    )


def test_v4_scores_match_known_values_and_are_monotonic_in_severity(spark):
    metric_combinations = ["".join(values) for values in product(*V4_VALUES.values())]
    actual = evaluate(
        spark,
        cvss4_base_score(F.col("x")),
        [build_vector("4.0", V4_VALUES, values) for values in metric_combinations],
    )
    scores = dict(zip(metric_combinations, actual, strict=True))
    assert {values: scores[values] for values in V4_KNOWN_SCORES} == V4_KNOWN_SCORES
    for values, score in scores.items():
        for position, allowed_values in enumerate(V4_VALUES.values()):
            less_severe = allowed_values[
                min(allowed_values.index(values[position]) + 1, len(allowed_values) - 1)
            ]
            assert (
                0
                <= scores[values[:position] + less_severe + values[position + 1 :]]
                <= score
            )


def test_malformed_v4_vector_returns_null(spark):
    valid_vector = build_vector("4.0", V4_VALUES, "NLNNNHHHNNN")
    malformed_vectors = [
        None,
        "",
        valid_vector.lower(),
        valid_vector[:-5],
        f"{valid_vector}/AV:N",
        valid_vector.replace("AT:N", "AT:X"),
        valid_vector[1:],
    ]
    assert set(evaluate(spark, cvss4_base_score(F.col("x")), malformed_vectors)) == {
        None
    }


def test_scores_each_advisory_by_first_v4_vector(spark, sample_dir):
    vectors = {
        advisory_id: severity["score"]
        for advisory_id, record in last_records(sample_dir).items()
        for severity in reversed(get_objects(record, "severity"))
        if severity.get("type") == "CVSS_V4"
    }
    scores = evaluate(spark, cvss4_base_score(F.col("x")), vectors.values())
    assert any(scores)
    expected = [
        (*id_and_vector, score, rating(score))
        for id_and_vector, score in zip(vectors.items(), scores, strict=True)
    ]
    assert_rows_equal(cvss4_base_scores(spark, sample_dir), expected)
