"""The reference timestamp from which a run derives all its dates."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta, timezone

DEFAULT_UTC_OFFSET_HOURS = 8
DEFAULT_LOOKBACK_DAYS = 60


def calendar(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive; empty if `start` is after `end`."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


@dataclass(frozen=True)
class RunClock:
    """A run's logical timestamp, and its only source of the current time.

    Attributes:
        now: the run timestamp; a naive datetime is treated as UTC.
        days: number of days to estimate, ending today, each as of the time of day of `now`.
        lookback_days: number of days of log and history data to read before each estimated day.
        utc_offset_hours: the fleet's fixed UTC offset, without daylight saving.
    """

    now: datetime
    days: int = 1
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS

    def __post_init__(self) -> None:
        if self.days < 1 or self.lookback_days < 1:
            raise ValueError("days and lookback_days must be at least 1")
        aware_now = (
            self.now if self.now.tzinfo else self.now.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "now", aware_now.astimezone(timezone.utc))

    @property
    def today(self) -> date:
        """The local date of `now`, which is the last day to estimate."""
        return (self.now + timedelta(hours=self.utc_offset_hours)).date()

    @property
    def yesterday(self) -> date:
        """The last day of history."""
        return self.today - timedelta(days=1)

    @property
    def first_day(self) -> date:
        """The first day to estimate."""
        return self.today - timedelta(days=self.days - 1)

    @property
    def window_start(self) -> date:
        """The start of the lookback window for log and history data."""
        return self.first_day - timedelta(days=self.lookback_days)

    @property
    def estimated_days(self) -> list[date]:
        """The days for which the run estimates losses."""
        return calendar(self.first_day, self.today)

    @property
    def history_days(self) -> list[date]:
        """The days of inverter history that the run needs."""
        return calendar(self.window_start, self.yesterday)

    @property
    def until_midnight(self) -> timedelta:
        """The time remaining until the next local midnight."""
        return self.midnight(self.today + timedelta(days=1)) - self.now

    def midnight(self, day: date) -> datetime:
        """Return the start of a local day as a UTC timestamp."""
        return datetime.combine(day, time(), timezone.utc) - timedelta(
            hours=self.utc_offset_hours
        )

    def earlier(self, *, days: int = 0, hours: int = 0) -> "RunClock":
        """Return a copy with `now` shifted back by the given days and hours."""
        return replace(self, now=self.now - timedelta(days=days, hours=hours))

    def spanning(self, days: int) -> "RunClock":
        """Return a copy that covers the last `days` days."""
        return replace(self, days=days)
