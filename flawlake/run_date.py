"""The logical date of a daily run."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple


class RunDate(NamedTuple):
    """A date as the zero-padded strings used in folder and partition names."""

    year: str
    month: str
    day: str

    @classmethod
    def of(cls, year: int | str, month: int | str, day: int | str) -> RunDate:
        """Build a zero-padded run date from its parts. Raises ``ValueError`` if the date is invalid."""
        return cls(*date(int(year), int(month), int(day)).isoformat().split("-"))

    @classmethod
    def parse(cls, text: str) -> RunDate:
        """Parse a ``YYYY-MM-DD`` or ``YYYY/MM/DD`` string."""
        parsed = datetime.strptime(text.replace("/", "-"), "%Y-%m-%d")
        return cls.of(parsed.year, parsed.month, parsed.day)

    @classmethod
    def yesterday(cls, now: datetime | None = None) -> RunDate:
        """Return the last complete UTC day, regardless of the local time zone."""
        previous_day = (now or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        ) - timedelta(days=1)
        return cls.of(previous_day.year, previous_day.month, previous_day.day)

    @property
    def folder(self) -> str:
        """The date as a ``YYYY/MM/DD`` path."""
        return "/".join(self)

    def __str__(self) -> str:
        return "-".join(self)
