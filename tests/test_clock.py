from datetime import date, datetime, timedelta, timezone

import pytest

from gridshade import RunClock, Settings
from gridshade.clock import calendar


def test_date_rolls_over_at_local_midnight():
    assert RunClock(datetime(2024, 1, 29, 15, 59, 59)).today == date(2024, 1, 29)
    assert RunClock(datetime(2024, 1, 29, 16)).today == date(2024, 1, 30)
    assert RunClock(datetime(2024, 1, 29, 4), utc_offset_hours=-5).today == date(
        2024, 1, 28
    )


def test_timezone_aware_datetime_is_normalized_to_utc():
    local_time = datetime(2024, 1, 30, 20, tzinfo=timezone(timedelta(hours=8)))
    assert RunClock(local_time) == RunClock(datetime(2024, 1, 30, 12))


def test_history_spans_earliest_lookback_window_through_yesterday():
    clock = RunClock(datetime(2024, 1, 30, 12))
    assert clock.history_days == calendar(date(2023, 12, 1), date(2024, 1, 29))
    assert clock.spanning(3).history_days == calendar(
        date(2023, 11, 29), date(2024, 1, 29)
    )
    assert clock.spanning(3).estimated_days == calendar(
        date(2024, 1, 28), date(2024, 1, 30)
    )


def test_calendar_is_empty_when_end_precedes_start():
    assert calendar(date(2024, 1, 5), date(2024, 1, 2)) == []


@pytest.mark.parametrize(
    "make",
    [
        lambda: RunClock(datetime(2024, 1, 30), days=0),
        lambda: Settings(light_max_days=40),
        lambda: Settings(nearest_days=0),
        lambda: Settings(inverter_types=()),
    ],
)
def test_rejects_invalid_parameters(make):
    with pytest.raises(ValueError):
        make()
