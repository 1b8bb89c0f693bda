"""Date range configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class Calendar:
    """The date boundaries of a run.

    report_start: the first day of events, clicks and site visits to include.
    lookback_start: the first day of installs and CRM records to include. It is earlier because
        a new booking can still be attributed to an old install.
    run_day: the day of the run. Its data is incomplete, so the report ends the day before.
    """

    report_start: date
    lookback_start: date
    run_day: date

    def __post_init__(self) -> None:
        if self.lookback_start > self.report_start:
            raise ValueError("lookback_start must not be after report_start")
        if self.run_day <= self.report_start:
            raise ValueError("run_day must be after report_start")

    @property
    def last_day(self) -> date:
        """The last complete day."""
        return self.run_day - timedelta(days=1)

    @property
    def report_days(self) -> int:
        """The number of complete days in the reporting period."""
        return (self.run_day - self.report_start).days


DEFAULT_CALENDAR = Calendar(
    report_start=date(2022, 10, 25),
    lookback_start=date(2022, 1, 1),
    run_day=date(2023, 3, 1),
)


def today() -> date:
    """Return the current date in UTC, the time zone used to interpret all datetimes."""
    return datetime.now(UTC).date()


def days_between(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
