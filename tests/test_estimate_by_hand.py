"""Test estimates against hand-computed results, using a shared fleet with one station per case."""

import math
from enum import IntEnum, auto

import pytest
from pytest import approx

from gridshade import Settings
from gridshade.operators.baseline import explode_baseline_picks
from gridshade.plans.estimate import Estimate
from tests.fleet import CLOCK, Fleet, collect_sorted_rows


class StationScenario(IntEnum):
    BENCHMARK_METHOD = auto()
    REPEATED_ROWS = auto()
    ONE_BENCHMARK = auto()
    TWO_BENCHMARKS = auto()
    ONLY_A_BENCHMARK = auto()
    STRANGERS = auto()
    GAINS = auto()
    NEVER_APPROVED = auto()
    BOTH_METHODS = auto()
    CURTAILED_59 = auto()
    CURTAILED_61 = auto()
    GOOD_FIT = auto()
    POOR_FIT = auto()
    ONE_POINT = auto()
    ONE_POINT_TWO_SENSORS = auto()
    SAME_IRRADIATION = auto()
    ONE_SENSOR = auto()
    TWO_SENSORS = auto()
    NO_SENSOR = auto()
    SIMILAR_DAY = auto()
    NO_SIMILAR_DAY = auto()
    JUST_SIMILAR = auto()
    JUST_NOT_SIMILAR = auto()


def add_days(fleet, station, curtailed_days, sensor_readings, daily_values):
    """Add station data. `daily_values` maps days ago to irradiation or (irradiation, energy)."""
    fleet.curtail(station, range(61 - curtailed_days, 61))
    for i, reading in enumerate(sensor_readings):
        fleet.point(station, reading, sensor=f"W{i}")
    for days_ago, values in daily_values.items():
        irradiation, energy = values if isinstance(values, tuple) else (values, None)
        fleet.log(station, days_ago, irradiation=irradiation)
        fleet.history(station, "any", days_ago, energy)


def add_inverter(fleet, station, code, benchmark_flag, capacity, today_energy, past=()):
    fleet.register(station, code, benchmark_flag, capacity)
    fleet.reading(station, code, today_energy, capacity)
    for days_ago, energy in enumerate(past, start=1):
        fleet.history(station, code, days_ago, energy, capacity)


def add_loss_cases(fleet):
    add_days(fleet, StationScenario.BENCHMARK_METHOD, 8, [4000], {1: 4.0, 2: 6.0})
    add_inverter(
        fleet, StationScenario.BENCHMARK_METHOD, "B1", 1, 100, 500, past=[400, 600]
    )
    add_inverter(
        fleet, StationScenario.BENCHMARK_METHOD, "N1", 0, 100, 300, past=[380, 540]
    )
    add_inverter(
        fleet, StationScenario.BENCHMARK_METHOD, "N2", 0, 50, 150, past=[210, 0]
    )
    add_inverter(fleet, StationScenario.BENCHMARK_METHOD, "N3", 0, 50, 100)

    add_days(fleet, StationScenario.REPEATED_ROWS, 1, [4000], {1: 4.0})
    add_inverter(fleet, StationScenario.REPEATED_ROWS, "B1", 1, 100, 500, past=[400])
    add_inverter(fleet, StationScenario.REPEATED_ROWS, "N1", 0, 100, 300, past=[400])
    add_inverter(fleet, StationScenario.REPEATED_ROWS, "N1", 0, 100, 300)

    for station, curtailed_days, daily_values, today_energy in [
        (StationScenario.BOTH_METHODS, 60, {1: 4.0}, 300),
        (StationScenario.CURTAILED_59, 59, {}, 300),
        (StationScenario.CURTAILED_61, 61, {}, 300),
        (StationScenario.GAINS, 3, {1: 4.0}, 600),
    ]:
        add_days(fleet, station, curtailed_days, [4000], daily_values)
        add_inverter(fleet, station, "B1", 1, 100, 500, past=[400])
        add_inverter(fleet, station, "N1", 0, 100, today_energy, past=[360])

    for station, inverters in {
        StationScenario.ONE_BENCHMARK: [(1, 100, 500), (0, 100, 300), (0, 200, 600)],
        StationScenario.TWO_BENCHMARKS: [(1, 100, 500), (1, 100, 480), (0, 200, 600)],
        StationScenario.ONLY_A_BENCHMARK: [(1, 39.92, 125.3)],
        StationScenario.STRANGERS: [
            (1, 100, 500),
            (1, 0, 10),
            (None, 100, 200),
            (0, 100, math.nan),
        ],
    }.items():
        fleet.curtail(station, range(60))
        for i, inverter in enumerate(inverters):
            add_inverter(fleet, station, f"I{i}", *inverter)
    fleet.reading(StationScenario.STRANGERS, "unregistered", 100, capacity=100)

    fleet.log(StationScenario.NEVER_APPROVED, 5, loss=9.0, status=0)
    add_inverter(fleet, StationScenario.NEVER_APPROVED, "N1", 0, 100, -12)


def add_baseline_cases(fleet):
    linear_history = {1: (2.0, 400), 2: (3.9, 780), 3: (4.0, 820), 4: (6.0, 1200)}
    add_days(fleet, StationScenario.GOOD_FIT, 31, [4000], linear_history)
    add_days(fleet, StationScenario.POOR_FIT, 40, [4000], {**linear_history, 5: 5.0})
    add_days(fleet, StationScenario.ONE_POINT, 40, [4000], {1: (4.0, 800)})
    add_days(
        fleet, StationScenario.ONE_POINT_TWO_SENSORS, 40, [4000, 4000], {1: (4.0, 800)}
    )
    add_days(
        fleet,
        StationScenario.SAME_IRRADIATION,
        40,
        [4000],
        {1: (4.0, 800), 2: (4.0, 820)},
    )

    daily_irradiation = {days_ago: 3.9 + days_ago / 10 for days_ago in range(1, 9)}
    add_days(fleet, StationScenario.ONE_SENSOR, 30, [4000], daily_irradiation)
    add_days(fleet, StationScenario.TWO_SENSORS, 8, [4000, 4000], daily_irradiation)
    add_days(fleet, StationScenario.NO_SENSOR, 15, [], {1: 0.0, 2: 4.0, 3: 3.0})

    add_days(fleet, StationScenario.SIMILAR_DAY, 7, [4000], {20: 4.1, 10: 4.1, 5: 5.0})
    add_days(
        fleet, StationScenario.NO_SIMILAR_DAY, 1, [3000], {20: 4.1, 10: 4.1, 5: 5.0}
    )
    add_days(fleet, StationScenario.JUST_SIMILAR, 1, [5000], {9: 5.25, 2: 1.0})
    add_days(fleet, StationScenario.JUST_NOT_SIMILAR, 1, [4000], {9: 4.2, 2: 1.0})


@pytest.fixture(scope="module")
def sources(spark):
    fleet = Fleet()
    add_loss_cases(fleet)
    add_baseline_cases(fleet)
    return fleet.sources(spark)


@pytest.fixture(scope="module")
def estimate(sources):
    return Estimate.of(sources, CLOCK)


@pytest.fixture(scope="module")
def losses(estimate):
    return group_by_station(estimate.losses, "loss_method", "limit_power")


@pytest.fixture(scope="module")
def picks(estimate):
    return collect_baseline_picks(estimate)


def group_by_station(df, *columns):
    grouped = {station: [] for station in StationScenario}
    for station, *values in collect_sorted_rows(df, "station_code", *columns):
        grouped[station].append(tuple(values))
    return grouped


def collect_baseline_picks(estimate):
    """Return each station's selection rule and ranked baseline dates, expressed as days ago."""
    picks_by_station = group_by_station(
        explode_baseline_picks(estimate.baseline), "pick_no", "pick_rule", "report_date"
    )
    return {
        station: (
            rows[0][1],
            [(CLOCK.today - report_date).days for _, _, report_date in rows],
        )
        for station, rows in picks_by_station.items()
        if rows
    }


def test_tier_boundaries(estimate):
    tiers = set(
        collect_sorted_rows(estimate.tiers, "curtailed_days", "tier", "capacity_method")
    )
    assert tiers >= {
        (1, "light", False),
        (7, "light", False),
        (8, "medium", False),
        (30, "medium", False),
        (31, "heavy", False),
        (59, "heavy", False),
        (60, "heavy", True),
        (61, "heavy", False),
    }


def test_expected_energy_uses_ratio_of_means_over_each_inverters_valid_days(estimate):
    expected_energy = group_by_station(
        estimate.expected_generation, "device_full_code", "expected_energy"
    )
    assert expected_energy[StationScenario.BENCHMARK_METHOD] == [
        ("N1", approx(460)),
        ("N2", approx(262.5)),
    ]


def test_inverter_without_history_reduces_loss(losses):
    assert losses[StationScenario.BENCHMARK_METHOD] == [
        ("benchmark", approx(460 + 262.5 - 550))
    ]


def test_duplicate_reading_role_and_expected_energy_rows_fan_out(losses):
    assert losses[StationScenario.REPEATED_ROWS] == [
        ("benchmark", approx(2 * 2 * 2 * (500 - 300)))
    ]


def test_capacity_method_scales_each_benchmark_to_station_capacity(losses):
    assert losses[StationScenario.ONE_BENCHMARK] == [("capacity", approx(2000 - 1400))]
    assert losses[StationScenario.TWO_BENCHMARKS] == [("capacity", approx(3920 - 1580))]


def test_pooled_benchmarks_are_scaled_together(sources):
    pooled_estimate = Estimate.of(sources, CLOCK, Settings(pool_benchmarks=True))
    losses = group_by_station(pooled_estimate.losses, "limit_power")
    assert losses[StationScenario.ONE_BENCHMARK] == [(approx(600),)]
    assert losses[StationScenario.TWO_BENCHMARKS] == [(approx(1960 - 1580),)]


def test_capacity_method_includes_inverters_without_role_and_skips_zero_capacity_benchmark(
    losses,
):
    assert losses[StationScenario.STRANGERS] == [("capacity", approx(400 * 5 - 810))]


def test_negative_losses_and_rounding_noise_are_not_published(losses):
    assert losses[StationScenario.GAINS] == []
    assert losses[StationScenario.ONLY_A_BENCHMARK] == []


def test_capacity_method_requires_exactly_sixty_curtailed_days(losses):
    assert losses[StationScenario.BOTH_METHODS] == [
        ("benchmark", approx(150)),
        ("capacity", approx(200)),
    ]
    assert (
        losses[StationScenario.CURTAILED_59]
        == losses[StationScenario.CURTAILED_61]
        == []
    )


def test_unapproved_report_puts_station_in_scope_without_baseline(losses, picks):
    assert StationScenario.NEVER_APPROVED not in picks
    assert losses[StationScenario.NEVER_APPROVED] == [("benchmark", approx(12))]


def test_yield_regression_statistics(estimate):
    fits = group_by_station(
        estimate.yield_lines, "points", "slope", "intercept", "r_square"
    )
    assert fits[StationScenario.GOOD_FIT] == [
        approx((4, 200.0624, 4.7518, 0.9991), abs=1e-4)
    ]
    assert fits[StationScenario.ONE_POINT] == [(1, 0, 800, None)]
    assert fits[StationScenario.ONE_POINT_TWO_SENSORS] == [(2, 0, 800, 1)]
    assert fits[StationScenario.SAME_IRRADIATION] == [(2, 0, 810, 0)]


def test_heavy_tier_selects_smallest_residual_over_nearest_irradiation(picks):
    assert picks[StationScenario.GOOD_FIT] == ("best_fit", [2])
    assert picks[StationScenario.ONE_POINT_TWO_SENSORS] == ("best_fit", [1])


def test_poor_fit_from_missing_history_falls_back_to_nearest_days(picks):
    assert picks[StationScenario.POOR_FIT] == ("nearest", [3, 2, 5, 1, 4])
    assert picks[StationScenario.ONE_POINT] == ("nearest", [1])


def test_candidate_days_are_duplicated_per_sensor(picks):
    assert picks[StationScenario.ONE_SENSOR] == ("nearest", [1, 2, 3, 4, 5, 6, 7])
    assert picks[StationScenario.TWO_SENSORS] == ("nearest", [1, 1, 2, 2, 3, 3, 4])


def test_settings_can_merge_sensors_and_limit_baseline_days(sources):
    estimate = Estimate.of(sources, CLOCK, Settings(single_sensor=True, nearest_days=3))
    assert collect_baseline_picks(estimate)[StationScenario.TWO_SENSORS] == (
        "nearest",
        [1, 2, 3],
    )


def test_station_without_sensor_ranks_by_recency_with_zero_irradiation_last(picks):
    assert picks[StationScenario.NO_SENSOR] == ("nearest", [2, 3, 1])


def test_light_tier_selects_earliest_similar_day_or_falls_back_to_latest(picks):
    assert picks[StationScenario.SIMILAR_DAY] == ("similar", [20])
    assert picks[StationScenario.NO_SIMILAR_DAY] == ("latest", [5])


def test_five_percent_threshold_applies_to_unrounded_deviation(picks):
    assert picks[StationScenario.JUST_SIMILAR] == ("similar", [9])
    assert picks[StationScenario.JUST_NOT_SIMILAR] == ("latest", [2])
