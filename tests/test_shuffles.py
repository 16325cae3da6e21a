"""Tests that queries on large tables minimize shuffles and avoid map-side sorting or hashing."""

from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridshade.operators import rows as row_operations
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.plans.ingest import CorrectedHistory
from gridshade.queries.catalog import all_queries
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.sources.tables import read_table
from gridshade.streaming.sensor_sessions import SensorSessionStream
from tests.compare import assert_same_rows
from tests.fleet import NOW, Fleet, day, create_df, collect_sorted_rows
from tests.plans import (
    BROADCAST_DISABLED_CONF,
    columns,
    execute_and_get_plan,
    get_metric,
    nodes,
    find_file_scans,
    get_shuffle_row_counts,
)

STATIONS, INVERTERS, DAYS = 4, 25, 60
NUM_READINGS = STATIONS * INVERTERS * DAYS

# Per-query limit on large shuffles (those writing more than NUM_READINGS / 2 rows).
MAX_SHUFFLES = {
    "equipment_health_score": 3,
    "inverter_factor_model": 2,
    "outage_energy_loss": 3,
    "inverter_daily_yield": 2,
    "monthly_curtailment_rate": 1,
    "benchmark_throttling_check": 1,
    "work_order_triage": 2,
    "fleet_yield_model": 2,
    "inverter_relative_performance": 2,
    "inverter_outage_spells": 1,
}


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    fleet = Fleet()
    for days_ago, station in product(range(1, DAYS + 1), range(STATIONS)):
        fleet.log(station, days_ago, loss=50.0 * (days_ago % 20 == 0))
        for index in range(INVERTERS):
            fleet.history(
                station, f"N{index}", days_ago, (400 + index) * (days_ago != index)
            )
            fleet.point(
                station, 900 - days_ago, NOW - timedelta(minutes=days_ago), f"W{index}"
            )
    for station, index in product(range(STATIONS), range(INVERTERS)):
        fleet.register(station, f"N{index}", int(index == 0))
    fleet.order(1, 1, "N3", 3, None)
    return fleet.write(tmp_path_factory.mktemp("fleet"))


@pytest.fixture
def plans_of(spark, fleet_dir, configure, written_plans):
    configure(BROADCAST_DISABLED_CONF)
    return lambda name: [
        execute_and_get_plan(all_queries()[name](spark, fleet_dir)),
        *written_plans,
    ]


def count_large_shuffles(plans):
    shuffles = (node for plan in plans for node in nodes(plan, "ShuffleExchange"))
    return sum(
        get_metric(node, "shuffleRecordsWritten") > NUM_READINGS / 2
        for node in shuffles
    )


def is_aggregated_before_shuffle(plans, column):
    aggregates = (node for plan in plans for node in nodes(plan, "Aggregate"))
    return any(
        not any(nodes(node, "Exchange")) and find_file_scans(node, column)
        for node in aggregates
    )


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_history_shuffles_stay_within_limit_and_precede_aggregation(plans_of, name):
    plans = plans_of(name)
    assert 0 < count_large_shuffles(plans) <= MAX_SHUFFLES[name]
    assert not is_aggregated_before_shuffle(plans, "loaded_at")


@pytest.mark.parametrize("name", ["fleet_yield_model", "inverter_factor_model"])
def test_models_shuffle_unaggregated_readings_once(plans_of, name):
    assert count_large_shuffles(plans_of(name)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "inverter_relative_performance",
        "inverter_daily_yield",
        "benchmark_method_backtest",
    ],
)
def test_daily_yield_sorts_record_versions_once(plans_of, name):
    sorts = (node for plan in plans_of(name) for node in nodes(plan, "SortExec"))
    assert sum("loaded_at" in columns(node) for node in sorts) == 1


def test_hot_key_is_deduplicated_before_shuffle(spark, monkeypatch):
    fleet = Fleet()
    for energy in range(5000):
        fleet.history(1, "repeated", 1, energy)
    fleet.history(1, "single", 1, 7)
    monkeypatch.setattr(row_operations, "ROWS_PER_TASK", 1000)
    latest_df = HISTORY_VERSIONS.current(
        fleet.sources(spark)["inverter_day"].coalesce(2)
    )
    assert (
        max(get_shuffle_row_counts(execute_and_get_plan(latest_df), "device_code")) <= 2
    )
    assert collect_sorted_rows(latest_df, "inverter_actual_power") == [(7,), (4999,)]


def test_exact_median_with_many_groups_matches_builtin(spark):
    df = spark.range(9000).select(
        F.least(F.floor(F.sqrt("id")), F.lit(30)).alias("key"),
        F.when(F.col("id") % 7 > 0, F.hash("id") % 20 / 3).alias("value"),
    )
    medians = row_operations.exact_median(
        df, ["key"], "value", "median", many_groups=True
    )
    assert_same_rows(
        medians, df.dropna().groupBy("key").agg(F.median("value").alias("median"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_station_day_matches_standard_join(spark, how):
    fleet = Fleet()
    for station, days_ago in product((None, 1, 2), (*range(0, 400, 7), 30_000)):
        fleet.history(station, "N", days_ago, 400)
        if station != 2 and days_ago % 2 == 0:
            fleet.log(station, days_ago, loss=days_ago or None)
    fleet.rows["inverter_day"] += [(1, "N", None, 100.0, 400.0, NOW)] * 2
    sources = fleet.sources(spark)
    history = sources["inverter_day"]
    log = sources["station_day"].select(*STATION_DATE_KEYS, "limit_power")
    joined = row_operations.join_by_station_day(history, log, how)
    assert_same_rows(joined, history.join(log, STATION_DATE_KEYS, how))


def test_corrected_history_shuffles_once_per_merge(
    spark, fleet_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(execute_and_get_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    history = CorrectedHistory(spark, str(tmp_path))
    for name in ("first", "again"):
        history.merge(read_table(spark, fleet_dir, "inverter_day"), name)
    assert count_large_shuffles(plans) == 2
    assert history.table.read().count() == NUM_READINGS
    assert len(history.table.read().inputFiles()) < 2 * DAYS


def test_daily_energy_aggregation_reuses_deduplication_partitioning(plans_of):
    (plan,) = plans_of("monthly_curtailment_rate")
    shuffles = nodes(plan, "ShuffleExchange")
    assert (
        sum(bool(find_file_scans(node, "inverter_actual_power")) for node in shuffles)
        == 2
    )


def test_benchmark_join_does_not_reshuffle_history_when_partition_counts_differ(
    plans_of, configure, monkeypatch
):
    monkeypatch.setattr(row_operations, "ROWS_PER_TASK", NUM_READINGS // 2)
    configure({"spark.sql.shuffle.partitions": "300"})
    assert count_large_shuffles(plans_of("benchmark_throttling_check")) == 1


def test_sensor_sessionization_uses_one_shuffle(spark, tmp_path):
    job = SensorSessionStream(spark, str(tmp_path))
    times = [NOW + timedelta(seconds=second) for second in (0, 600, 1201)]
    points = [("zone", 1, "W1", day(0), time) for time in times * 2]
    sessions = job.summarize(job.current(create_df(spark, points, job.journal_schema)))
    assert (
        len(get_shuffle_row_counts(execute_and_get_plan(sessions), "sensor_code")) == 1
    )
    assert collect_sorted_rows(
        sessions, "session_start", "session_end", "point_times"
    ) == [
        (times[0], times[1], 2),
        (times[2], times[2], 1),
    ]


def test_quality_report_counts_keys_in_bounded_partitions(plans_of, monkeypatch):
    monkeypatch.setattr(row_operations, "ROWS_PER_TASK", NUM_READINGS // 20)
    (plan,) = plans_of("source_quality_report")
    assert not is_aggregated_before_shuffle([plan], "inverter_actual_power")
    assert max(node.numPartitions() for node in nodes(plan, "ShuffleExchange")) >= 20


def test_sensor_faults_shuffle_points_once_before_aggregation(plans_of):
    plans = plans_of("sensor_day_faults")
    assert count_large_shuffles(plans) == 1
    assert not is_aggregated_before_shuffle(plans, "sensor_code")


def test_detects_outages_regardless_of_start_date_and_duration(spark, tmp_path):
    fleet = Fleet()
    outages = list(product(range(100, 170), (1, 70)))
    for days_ago in range(1, 172):
        fleet.history(1, "steady", days_ago, 400)
        for start, duration in outages:
            fleet.history(
                1,
                f"{start}-{duration}",
                days_ago,
                0 if 0 <= start - days_ago < duration else 400,
            )
    actual = all_queries()["inverter_outage_spells"](spark, fleet.write(tmp_path))
    assert collect_sorted_rows(actual) == [
        (
            1,
            f"{start}-{duration}",
            day(start),
            day(start - duration + 1),
            duration,
            False,
        )
        for start, duration in outages
    ]
