"""Tests for loss reports and log trends against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from gridshade.queries import estimate, reports
from tests.fleet import NOW, Fleet, day, collect_sorted_rows

EARLY_LOAD_TIME = NOW - timedelta(days=5)


def add_station(
    fleet, station, readings, past=None, curtailed=(20,), ago=0, loaded=NOW
):
    """Add a station to the fleet, registering device codes that start with B as benchmarks.

    By default, the history is one uncurtailed day on which every inverter produced 400 kWh.
    """
    for curtailed_days_ago in curtailed:
        fleet.log(station, curtailed_days_ago, loss=50, loaded=loaded)
    past = {9: dict.fromkeys(readings, 400)} if past is None else past
    for history_days_ago, energies in past.items():
        fleet.log(station, history_days_ago, loaded=loaded)
        for code, energy in energies.items():
            fleet.history(station, code, history_days_ago, energy, loaded=loaded)
    for code, energy in readings.items():
        fleet.register(station, code, int(code.startswith("B")))
        fleet.reading(station, code, energy, ago=ago, loaded=loaded)


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    fleet = Fleet()
    add_station(fleet, 1, {"B": 500, "N": 300})
    fleet.log(2, 5, loss=50, status=0)
    add_station(fleet, 3, {})
    add_station(fleet, 4, {"N": 300})
    add_station(fleet, 5, {"B": 500, "N": 600})
    add_station(fleet, 6, {"B": 500, "N": 300}, past={})
    add_station(fleet, 7, {"B": 500, "N": 300}, past={9: {"B": 400}})
    heavy_readings = {"B1": 500, "B2": 400, "N": 150}
    add_station(
        fleet,
        8,
        heavy_readings,
        past={60: dict.fromkeys(heavy_readings, 400)},
        curtailed=range(60),
    )
    ranking_readings = {
        "B": 500,
        "a": 400,
        "Z": 400,
        "C": 0,
        "D": 450,
        "E": 470,
        "F": 490,
        "G": 520,
    }
    add_station(
        fleet,
        9,
        ranking_readings | {"new": 40},
        past={9: dict.fromkeys(ranking_readings, 400)},
    )
    history = {
        1: {"B": 400, "N": 400},
        2: {"B": 400, "N": 200},
        3: {"B": 400, "N": 300, "M": 400},
    }
    add_station(
        fleet, 10, {"B": 400, "N": 100, "M": 350}, past=history, curtailed=range(20, 28)
    )
    return fleet.write(tmp_path_factory.mktemp("reports"))


def test_coverage_audit_reports_every_outcome(spark, fleet_dir):
    assert collect_sorted_rows(reports.loss_coverage_audit(spark, fleet_dir)) == [
        (1, "light", 1, "published"),
        (2, "none", 0, "not_approved"),
        (3, "light", 1, "no_readings"),
        (4, "light", 1, "no_benchmark"),
        (5, "light", 1, "no_loss"),
        (6, "light", 0, "no_baseline"),
        (7, "light", 1, "no_prediction"),
        (8, "heavy", 1, "published"),
        (9, "light", 1, "published"),
        (10, "medium", 3, "published"),
    ]


def test_ranking_returns_top_five_and_breaks_ties_by_code_point(spark, fleet_dir):
    ranking_df = reports.inverter_loss_ranking(spark, fleet_dir)
    actual = collect_sorted_rows(
        ranking_df, "station_code", "loss_rank", "device_full_code", "inverter_loss"
    )
    assert {row[0] for row in actual} == {1, 8, 9, 10}
    expected = [("C", 500), ("Z", 100), ("a", 100), ("D", 50), ("E", 30)]
    assert [row[2:] for row in actual if row[0] == 9] == expected


def test_loss_equals_throttling_plus_outage_minus_unpredicted_output(spark, fleet_dir):
    causes_df = reports.loss_by_cause(spark, fleet_dir).where(
        "station_code IN (1, 5, 9)"
    )
    assert collect_sorted_rows(causes_df) == [
        (1, 200, 200, 0, 0, 0),
        (9, 730, 270, 500, 40, 1),
    ]


def test_rollup_counts_station_with_both_methods_once(spark, fleet_dir, empty_dir):
    assert collect_sorted_rows(reports.fleet_loss_rollup(spark, fleet_dir)) == [
        ("all", "all", 4, 3130, 1650),
        ("all", "benchmark", 4, 1480, 730),
        ("all", "capacity", 1, 1650, 1650),
        ("heavy", "all", 1, 1950, 1650),
        ("heavy", "benchmark", 1, 300, 300),
        ("heavy", "capacity", 1, 1650, 1650),
        ("light", "all", 2, 930, 730),
        ("light", "benchmark", 2, 930, 730),
        ("medium", "all", 1, 250, 250),
        ("medium", "benchmark", 1, 250, 250),
    ]
    assert collect_sorted_rows(reports.fleet_loss_rollup(spark, empty_dir)) == [
        ("all", "all", 0, 0, 0)
    ]


def test_method_comparison_covers_any_tier_and_keeps_negative_losses(spark, fleet_dir):
    comparison_df = reports.loss_method_comparison(spark, fleet_dir)
    assert collect_sorted_rows(comparison_df.where("station_code IN (3, 4, 5, 8)")) == [
        (4, "light", 0, -300, -300, -300),
        (5, "light", 1, -100, -100, -100),
        (8, "heavy", 2, 300, 1650, 300),
    ]


def test_excluding_baseline_date_can_drop_inverter_prediction(spark, fleet_dir):
    assert collect_sorted_rows(reports.loss_baseline_sensitivity(spark, fleet_dir)) == [
        (10, 3, 250, -150, 300)
    ]


def test_late_arriving_rows_update_add_and_remove_losses(spark, tmp_path):
    fleet = Fleet()
    for station in (1, 2, 3):
        add_station(fleet, station, {"B": 500, "N": 300}, ago=2, loaded=EARLY_LOAD_TIME)
    fleet.reading(2, "N", 450, ago=2)
    fleet.reading(3, "N", 900, ago=2)
    add_station(fleet, 4, {"B": 500, "N": 300}, ago=2)
    restated_df = reports.loss_restatement(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(
        restated_df, "station_code", "first_loss", "restated_loss"
    ) == [
        (1, 200, 200),
        (2, 200, 250),
        (3, 200, None),
        (4, None, 200),
    ]


def test_latest_approved_report_is_compared_with_estimate(spark, tmp_path):
    fleet = Fleet()
    for station in (1, 2, 3):
        add_station(fleet, station, {"B": 500, "N": 300}, ago=1)
    fleet.log(1, 1, loss=999, loaded=EARLY_LOAD_TIME)
    fleet.log(1, 1, loss=80)
    fleet.log(1, 1, loss=-100)
    fleet.log(2, 1, loss=70, status=0)
    fleet.log(3, 1, loss=None, irradiation=None)
    fleet.point(3, 4000, NOW - timedelta(days=1))
    fleet.log(4, 2, loss=30)
    fleet.log(4, 3, loss=30)
    assert collect_sorted_rows(
        reports.reported_vs_estimated_loss(spark, fleet.write(tmp_path))
    ) == [
        (1, day(1), 100, 200, "both", 2),
        (2, day(1), None, 200, "estimated_only", None),
        (3, day(1), 0, 200, "estimated_only", None),
        (4, day(2), 30, None, "reported_only", None),
    ]


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    """Write four heavily curtailed stations.

    Station 1 has no uncurtailed days and station 2 has a poor linear fit. Stations 3 and 4 fit
    exactly, and their closest days differ from today's irradiation by 8% and 4% respectively.
    """
    fleet = Fleet()
    fleet.curtail(1, range(10, 41))
    cases = [
        (2, (100, 300, 100), 3),
        (3, (100, 200, 368), 3.68),
        (4, (100, 200, 384), 3.84),
    ]
    for station, energies, closest_irradiation in cases:
        fleet.curtail(station, range(10, 41))
        fleet.point(station, 4000)
        for days_ago, (irradiation, energy) in enumerate(
            zip((1, 2, closest_irradiation), energies, strict=True), 1
        ):
            fleet.log(station, days_ago, irradiation=irradiation)
            fleet.history(station, "A", days_ago, energy)
    fleet.log(4, 3, irradiation=3.84)
    return fleet.write(tmp_path_factory.mktemp("heavy"))


def test_regression_fallback_reports_every_reason(spark, heavy_dir):
    assert collect_sorted_rows(estimate.regression_fallback(spark, heavy_dir)) == [
        (1, 31, 0, None, "no_candidates"),
        (2, 31, 3, approx(0), "poor_fit"),
        (3, 31, 3, approx(1), "no_close_day"),
    ]
    assert collect_sorted_rows(
        estimate.best_fit_day(spark, heavy_dir), "station_code"
    ) == [(4,)]


def test_looser_thresholds_accept_more_rows_including_duplicates(spark, heavy_dir):
    sweep_rows = collect_sorted_rows(reports.regression_gate_sweep(spark, heavy_dir))
    assert len(sweep_rows) == 27
    assert {row[2:] for row in sweep_rows} == {(2, 0, 0), (5, 2, 1), (10, 3, 2)}


def test_rolling_tiers_update_as_reports_enter_and_leave_window(spark, tmp_path):
    fleet = Fleet()
    fleet.curtail(1, [2] * 7 + [1] + [0] * 23)
    fleet.curtail(2, [88])
    fleet.log(3, 4, loss=5, status=2)
    assert collect_sorted_rows(reports.rolling_tiers(spark, fleet.write(tmp_path))) == [
        (1, day(2), 7, "light", None),
        (1, day(1), 8, "medium", "light"),
        (1, day(0), 31, "heavy", "medium"),
        (2, day(29), 1, "light", "light"),
        (2, day(28), 1, "light", "light"),
    ]


def test_episodes_and_monthly_rates_deduplicate_to_max_daily_loss(spark, tmp_path):
    fleet = Fleet()
    for days_ago, loss in [
        (31, 10),
        (30, 20),
        (30, -40),
        (29, 50),
        (29, 50),
        (28, 0),
        (27, 100),
    ]:
        fleet.log(1, days_ago, loss)
    fleet.log(1, 26, loss=7, status=0)
    for days_ago in (31, 30, 29, 29, 28, 26):
        fleet.history(1, "A", days_ago, 100)
    data_dir = fleet.write(tmp_path)
    assert collect_sorted_rows(reports.curtailment_episodes(spark, data_dir)) == [
        (1, day(31), day(29), 3, 100),
        (1, day(27), day(27), 1, 100),
    ]
    assert collect_sorted_rows(reports.monthly_curtailment_rate(spark, data_dir)) == [
        (1, date(2023, 12, 1), 2, 2, 200, 50, 0.2),
        (1, date(2024, 1, 1), 2, 1, 200, 50, 0.2),
    ]
