"""Date and timestamp parsing and conversion, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flawlake.schema import DAY_KEY

_EPOCH = "timestamp_ntz '1970-01-01'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 captures the local timestamp, truncated to microseconds.
_TIMESTAMP_PATTERN = rf"\A({_DATE}T{_HOUR_MINUTE}:[0-5]\d(?!\d)(?:\.\d{{1,6}})?)\d*(?:Z|[+-]{_HOUR_MINUTE})\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]`` plus ``Z`` or an offset as a UTC ``timestamp_ntz``; null if invalid."""
    local_timestamp = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    utc_offset = F.when(text.endswith("Z"), F.make_dt_interval()).otherwise(
        F.right(text, F.lit(6)).try_cast("interval hour to minute")
    )
    return local_timestamp - utc_offset


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return F.floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + micros * F.expr("interval 1 microsecond")


def extract_date_string(text: Column) -> Column:
    """Return the date part of a timestamp string (before the first ``T``) without applying its UTC offset."""
    return F.substring_index(text, "T", 1)


def partition_date_string() -> Column:
    """Format the ``year``, ``month`` and ``day`` partition columns as ``YYYY-MM-DD``."""
    return F.concat_ws("-", *DAY_KEY)


def partition_date() -> Column:
    """Return the ``year``, ``month`` and ``day`` columns as a date, or null if invalid or not zero-padded."""
    return F.when(
        partition_date_string().rlike(rf"\A{_DATE}\z"),
        partition_date_string().try_cast("date"),
    )


def date_partition_columns(date: Column) -> dict[str, Column]:
    """Split a date into zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date_string = date.cast("string")
    return {
        name: F.split_part(date_string, F.lit("-"), F.lit(position))
        for position, name in enumerate(DAY_KEY, start=1)
    }
