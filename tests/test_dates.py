"""Tests for run dates and timestamp parsing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flawlake.functions.dates import parse_utc_timestamp
from flawlake.run_date import RunDate
from tests.rows import evaluate


@pytest.mark.parametrize(
    "now", ["2024-03-01T00:00Z", "2024-02-29T16:30-08:00", "2024-03-02T08:59+09:00"]
)
def test_yesterday_returns_previous_utc_day(now):
    assert RunDate.yesterday(datetime.fromisoformat(now)) == ("2024", "02", "29")


def test_run_date_is_zero_padded_and_validated():
    assert RunDate.parse("2025/2/3") == RunDate.of(2025, "2", 3) == ("2025", "02", "03")
    with pytest.raises(ValueError):
        RunDate.parse("2025-02-29")


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    expected = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T01:00:00.75+02:00": datetime(2024, 12, 31, 23, 0, 0, 750_000),
        "2025-01-01T23:45:00.9999999-00:30": datetime(2025, 1, 2, 0, 15, 0, 999_999),
        **dict.fromkeys(
            [
                "2025-02-30T00:00:00Z",
                "2025-01-01T00:00:60Z",
                "2025-01-01T00:00:00",
                "2025-01-01",
            ]
        ),
        **dict.fromkeys(["", None]),
    }
    assert evaluate(spark, parse_utc_timestamp(F.col("x")), expected) == list(
        expected.values()
    )
