"""Tests for inverter analyses and maintenance reports against hand-calculated results."""

from datetime import timedelta

import pytest
from pytest import approx

from gridshade.plans.ingest import CorrectedHistory
from gridshade.queries import inverters, maintenance
from tests.fleet import NOW, Fleet, day, collect_sorted_rows


def write_with_duplicates(fleet, folder):
    """Write the fleet with every row duplicated, since duplicates must not affect these results."""
    for rows in fleet.rows.values():
        rows *= 2
    return fleet.write(folder)


@pytest.fixture(scope="module")
def yield_dir(tmp_path_factory):
    fleet = Fleet()
    for code, flag in [("B", 1), ("B", 0), ("N", 0), ("M", 0), ("X", 2)]:
        fleet.register(1, code, flag)
    for days_ago, loss, irradiation in [
        (5, 0, 5),
        (3, 0, 4),
        (3, 0, 4000),
        (2, 0, 5),
        (2, -9, 4),
    ]:
        fleet.log(1, days_ago, loss, irradiation)
    fleet.log(1, 1, status=0)
    production = {
        "B": {5: 400, 3: 200, 2: 130},
        "N": {5: 200, 3: 200, 2: 50},
        "M": {5: 400, 3: 0},
    }
    for code, energies in (production | {"X": {1: 100}}).items():
        for days_ago, energy in energies.items():
            fleet.history(1, code, days_ago, energy)
    fleet.history(1, "M", 3, 999, loaded=NOW - timedelta(days=1))
    return write_with_duplicates(fleet, tmp_path_factory.mktemp("yield"))


def test_daily_yield_includes_role_benchmark_and_log_state(spark, yield_dir):
    yields_df = inverters.inverter_daily_yield(spark, yield_dir)
    assert collect_sorted_rows(
        yields_df.drop("station_code", "energy", "capacity")
    ) == [
        ("B", day(5), 4, "benchmark", 4, False, 5),
        ("B", day(3), 2, "benchmark", 2, False, 4),
        ("B", day(2), 1.3, "benchmark", 1.3, True, 5),
        ("M", day(5), 4, "ordinary", 4, False, 5),
        ("N", day(5), 2, "ordinary", 4, False, 5),
        ("N", day(3), 2, "ordinary", 2, False, 4),
        ("N", day(2), 0.5, "ordinary", 1.3, True, 5),
        ("X", day(1), 1, "unknown", None, None, None),
    ]


def test_relative_performance_compares_ratio_of_means_to_exact_median(spark, yield_dir):
    assert collect_sorted_rows(
        inverters.inverter_relative_performance(spark, yield_dir)
    ) == [
        (1, "M", 1, 1, approx(1.2), None),
        (1, "N", 2, approx(2 / 3), approx(0.8), approx(0.25)),
    ]


def test_backtest_uses_leave_one_out_predictions(spark, yield_dir):
    # N's predictions are 400 and 100 kWh versus an actual 200. M has no other day to predict from.
    assert collect_sorted_rows(
        inverters.benchmark_method_backtest(spark, yield_dir)
    ) == [(1, 2, 0.25, 0.75, 1)]


def test_throttling_check_reports_retained_share_of_benchmark_yield(spark, yield_dir):
    assert collect_sorted_rows(
        inverters.benchmark_throttling_check(spark, yield_dir)
    ) == [(1, "B", 1, 2, approx(0.26), approx(0.65), approx(0.4))]


def test_reverting_to_previous_capacity_starts_new_period(spark, tmp_path):
    fleet = Fleet()
    for days_ago, capacity in [(9, 50), (8, 0), (6, 50), (5, 60), (2, 50)]:
        fleet.history(1, "A", days_ago, None, capacity)
    assert collect_sorted_rows(
        inverters.inverter_capacity_periods(
            spark, write_with_duplicates(fleet, tmp_path)
        )
    ) == [
        (1, "A", day(9), day(5), 50, 2),
        (1, "A", day(5), day(2), 60, 1),
        (1, "A", day(2), None, 50, 1),
    ]


def test_reads_corrected_history_instead_of_source_when_present(
    spark, tmp_path, capsys
):
    fleet = Fleet()
    data_dir = fleet.write(tmp_path)
    fleet.history(1, "A", 3, 100)
    history = CorrectedHistory(spark, f"{data_dir}/corrected_history")
    history.merge(fleet.sources(spark)["inverter_day"], "first")
    periods_df = inverters.inverter_capacity_periods(spark, data_dir)
    assert collect_sorted_rows(periods_df) == [(1, "A", day(3), None, 100, 1)]
    periods_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_outages_count_only_station_producing_days(spark, tmp_path):
    fleet = Fleet()
    for days_ago in (9, 8, 7, 5, 4, 3, 1):
        fleet.history(1, "steady", days_ago, 100)
    for days_ago, energy in [(9, 0), (8, 100), (7, -1), (5, None), (3, 100)]:
        fleet.history(1, "flaky", days_ago, energy)
    fleet.history(1, "never", 4, 0)
    assert collect_sorted_rows(
        inverters.inverter_outage_spells(spark, write_with_duplicates(fleet, tmp_path))
    ) == [
        (1, "flaky", day(7), day(4), 3, False),
        (1, "flaky", day(1), day(1), 1, True),
    ]


def test_outage_loss_is_effective_capacity_times_missed_station_yield(spark, tmp_path):
    fleet = Fleet()
    for days_ago, energy in {12: 400, 11: 200, 10: 300, 9: 500, 8: 100}.items():
        fleet.history(1, "P", days_ago, energy)
        fleet.history(1, "Q", days_ago, energy)
    for code, days_ago, energy in [("A", 12, 200), (" a", 11, 140), ("a ", 8, 50)]:
        fleet.history(1, code, days_ago, energy, capacity=50)
    fleet.history(1, "UNSIZED", 9, 80, capacity=0)
    orders = [(1, 11, "outage"), (2, 5, "outage"), (3, 9, "fading"), (4, 6, "outage")]
    for order_id, opened, fault_type in [*orders, (5, 10, "outage")]:
        fleet.order(order_id, 1, " a ", opened, None, fault_type, "rejected")
    assert collect_sorted_rows(
        maintenance.outage_energy_loss(spark, write_with_duplicates(fleet, tmp_path))
    ) == [
        (1, "A", day(10), day(9), (50 + 70) / 2 * (3 + 5), 4),
        (1, "UNSIZED", day(8), day(8), None, None),
    ]


def test_overlapping_work_orders_merge_into_one_incident(spark, tmp_path):
    fleet = Fleet()
    for code, device_type in [
        ("A", 206),
        ("a ", 201),
        ("B", 201),
        ("T", 205),
        ("?", None),
    ]:
        fleet.register(1, code, 0, kind=device_type)
    overlapping = [(30, 25), (29, 28), (25, 21)]
    adjacent = [(20, 19)]
    ignored = [(10, 12), (91, 80)]
    for order_id, (opened, closed) in enumerate(
        [*overlapping, *adjacent, *ignored, (3, 2), (2, -4)]
    ):
        fleet.order(order_id, 1, "a", opened, closed)
    fleet.order(20, 1, "B", 5, 4, status="rejected")
    fleet.order(21, 1, "unregistered", 5, 4)
    assert collect_sorted_rows(
        maintenance.equipment_reliability(spark, write_with_duplicates(fleet, tmp_path))
    ) == [
        (201, 2, 3, 1, 10 + 2 + 4, 6, approx((2 * 91 - 16) / 3)),
        (205, 1, 0, 0, 0, None, None),
    ]


def test_auxiliary_equipment_faults_are_grouped_into_periods(
    spark, tmp_path, empty_dir
):
    fleet = Fleet()
    for days_ago in range(1, 12):
        temperature = {9: 56, 8: 70, 7: 55, 6: 60, 2: -999}.get(days_ago, 40)
        fleet.equipment(
            1,
            "t1 " if days_ago == 8 else "T1",
            days_ago,
            0 if days_ago == 1 else 1440,
            temperature,
        )
        currents = {5: [5, None, 2, 5], 4: [], 3: [0, 0, 0], 2: None}.get(
            days_ago, [5, 4, 5]
        )
        fleet.equipment(1, "BOX", days_ago, currents=currents)
    fleet.equipment(1, "BOX", 10, online=0, loaded=NOW - timedelta(days=1))
    fleet.order(7, 1, "T1", 8, None, "overheating")
    fleet.order(8, 1, "BOX", 5, None, "overheating")
    faults_df = maintenance.auxiliary_equipment_faults(
        spark, write_with_duplicates(fleet, tmp_path)
    )
    assert collect_sorted_rows(faults_df.drop("station_code")) == [
        ("BOX", "string_fault", day(5), day(5), None),
        ("T1", "outage", day(1), day(1), None),
        ("T1", "overheating", day(9), day(8), 7),
        ("T1", "overheating", day(6), day(6), None),
    ]
    assert maintenance.auxiliary_equipment_faults(spark, empty_dir).isEmpty()


def test_missing_readings_are_outages_unless_isolated_or_station_wide(spark, tmp_path):
    fleet = Fleet()
    missing_days = {25, 20, 19, 15, 13, 2, 1}
    null_days = {22, 10, 9}
    for days_ago in set(range(1, 30)) - {14, 6, 5}:
        fleet.equipment(1, "STEADY", days_ago)
        if days_ago not in missing_days:
            fleet.equipment(
                1, "FLAKY", days_ago, online=None if days_ago in null_days else 1440
            )
        if days_ago < 10:
            fleet.equipment(1, "NEW", days_ago, online=0 if days_ago == 9 else 1440)
    fleet.order(3, 1, "flaky ", 17, None)
    faults_df = maintenance.auxiliary_equipment_faults(
        spark, write_with_duplicates(fleet, tmp_path)
    )
    assert collect_sorted_rows(faults_df.drop("station_code")) == [
        ("FLAKY", "outage", day(20), day(19), 3),
        ("FLAKY", "outage", day(15), day(13), None),
        ("FLAKY", "outage", day(10), day(9), None),
        ("FLAKY", "outage", day(2), day(1), None),
        ("NEW", "outage", day(9), day(9), None),
    ]
