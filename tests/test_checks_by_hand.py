"""Test source data quality checks against hand-computed results. All faults are synthetic."""

import math
from datetime import timedelta

from pytest import approx

from gridshade.queries import quality
from tests.fleet import CLOCK, NOW, Fleet, day, collect_sorted_rows

EARLY_LOAD_TIME = NOW - timedelta(days=5)


def test_quality_report_counts_key_and_value_issues(spark, tmp_path):
    fleet = Fleet()
    for irradiation in (4, 0, -1):
        fleet.log(1, 1, irradiation=irradiation)
    fleet.log(1, 2, irradiation=-math.inf)
    fleet.log(None, 2, irradiation=None)
    fleet.log(None, 2, irradiation=math.nan)
    fleet.register(1, "A", 0)
    fleet.register(1, "a", 0)
    key_metrics = "row_count null_key_rows repeated_keys surplus_rows".split()
    value_metrics = "missing_values zero_values negative_values".split()
    report_df = quality.source_quality_report(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(
        report_df, "table_name", *key_metrics, *value_metrics
    ) == [
        ("device", 2, 0, 0, 0, 0, 0, 0),
        ("inverter_day", 0, 0, 0, 0, 0, 0, 0),
        ("inverter_today", 0, 0, 0, 0, 0, 0, 0),
        ("irradiance_points", 0, 0, 0, 0, 0, 0, 0),
        ("station_day", 6, 2, 1, 2, 3, 1, 1),
    ]


def test_registry_reconciliation_reports_first_finding_per_inverter(spark, tmp_path):
    fleet = Fleet()
    fleet.register(1, "unregistered", 0, kind=203)
    for code in ("silent", "silent", "registered_twice", "registered_twice"):
        fleet.register(1, code, None)
    fleet.register(1, "no_role", 2, capacity=0)
    fleet.register(1, "no_capacity", 1, capacity=math.nan)
    fleet.register(1, "capacity_differs", 0, capacity=101)
    fleet.register(1, "sound", 0)
    findings = {row[1] for row in fleet.rows["device"]} - {"sound"}
    for code in (*findings, "sound", "sound"):
        fleet.reading(1, code, 5, ago=int(code == "silent"))
    result_df = quality.registry_reconciliation(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(result_df, "device_full_code", "finding") == [
        (f, f) for f in sorted(findings)
    ]


def test_snapshot_history_reconciliation_compares_latest_versions_on_shared_dates(
    spark, tmp_path
):
    fleet = Fleet()
    for code, history_energy, live_energy in [
        ("same", 10, 10),
        ("unknown", None, math.nan),
        ("other", 20, -5),
    ]:
        fleet.history(1, code, 1, history_energy)
        fleet.reading(1, code, live_energy, ago=1)
    fleet.history(1, "same", 1, 99, loaded=EARLY_LOAD_TIME)
    fleet.reading(1, "same", 3, ago=1)
    fleet.history(1, "past only", 1, 7)
    fleet.reading(2, "live only", 8, ago=1)
    fleet.history(1, "same", 2, 10)
    result_df = quality.snapshot_history_reconciliation(spark, fleet.write(tmp_path))
    metrics = (
        "only_history only_live agreeing differing history_energy live_energy".split()
    )
    assert collect_sorted_rows(result_df, "station_code", *metrics) == [
        (1, 1, 0, 2, 1, 37, 10),
        (2, 0, 1, 0, 0, 0, 8),
    ]


def test_sensor_agreement_uses_max_approved_value_with_five_percent_tolerance(
    spark, tmp_path
):
    fleet = Fleet()
    for irradiation, status in [(5.25, 1), (3, 1), (9, 0)]:
        fleet.log(1, 0, irradiation=irradiation, status=status)
    for sensor, value in [("edge", 5000), ("edge", 100), ("low", 4200), ("zero", 0)]:
        fleet.point(1, value, sensor=sensor)
    fleet.point(2, 4000)
    result_df = quality.sensor_log_agreement(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(
        result_df, "sensor_code", "point_times", "deviation", "agrees"
    ) == [
        ("edge", 1, 0.05, True),
        ("low", 1, approx(0.25), False),
        ("zero", 1, None, False),
    ]


def test_sensor_day_is_flagged_only_if_daily_max_is_unreliable(spark, tmp_path):
    # Sensor name -> (local start hour, readings at two-hour intervals).
    series = {
        "ends on a spike": (6, [0, 500, 1500, 3000, 4000, 99999]),
        "passing spike": (6, [0, 3500, 6900, 4000, 4500]),
        "stuck from ten": (6, [0, 500, 900, 900, 900, 900]),
        "flat at zero": (6, [0, 0, 0, 0, 0]),
        "reset late": (0, [5000, 0, 0, 0, 500, 1500, 3000]),
        "reset late on a brighter day": (0, [2000, 0, 0, 0, 500, 1500, 3000]),
        "night only": (0, [0, 0, 0]),
        "ends on a failed reading": (6, [0, 500, 1500, 3000, 4000, -1]),
        "level after sunset": (12, [3000, 3800, 4000, 4000, 4000]),
        "caught up": (6, [0, 500, 500, 500, 3000, 3500]),
    }
    fleet = Fleet()
    for sensor, (start_hour, values) in series.items():
        for step, value in enumerate(values):
            event_time = CLOCK.midnight(day(0)) + timedelta(hours=start_hour + 2 * step)
            for reading in (value, value, value - 1):
                fleet.point(1, reading, event_time, sensor)
    faults_df = quality.sensor_day_faults(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(faults_df, "sensor_code", "fault", "max_qx012") == [
        ("ends on a spike", "spike", 99999),
        ("flat at zero", "dead", 0),
        ("passing spike", "spike", 6900),
        ("reset late", "late_reset", 5000),
        ("stuck from ten", "stuck", 900),
    ]


def test_irradiation_gap_fill_prefers_log_then_masts_then_benchmarks(spark, tmp_path):
    fleet = Fleet()
    fleet.register(1, "B", 1)
    for days_ago, energy in {1: 300, 2: 400, 3: 200, 4: 5000}.items():
        fleet.history(1, "B", days_ago, energy)
    fleet.log(1, 1, irradiation=3.0)
    fleet.log(1, 1, irradiation=3500.0)
    fleet.log(1, 2, irradiation=9.0, status=0)
    for code, total in {"M1": 5.0, "M2": 7.0, "M3": -1.0}.items():
        fleet.register(1, code, None, kind=203)
        fleet.total(1, code, 1, total)
        fleet.total(1, code, 2, total)
        fleet.total(1, code, 2, 11.0, loaded=NOW - timedelta(hours=1))
    filled_rows = collect_sorted_rows(
        quality.irradiation_gap_fill(spark, fleet.write(tmp_path))
    )
    assert filled_rows == [
        *((1, day(days_ago), None, "none") for days_ago in range(90, 3, -1)),
        (1, day(3), 2 * (3 / 3 + 6 / 4) / 2, "benchmark"),
        (1, day(2), 6, "mast"),
        (1, day(1), 3, "log"),
    ]
