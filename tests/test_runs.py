"""Tests that packing rows into runs preserves them exactly across batch and period boundaries."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridshade.models.fleet_yield import FleetYieldModel
from gridshade.operators import rows as row_operations
from gridshade.operators.runs import pack_runs, unpacked
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.schemas import HISTORY_INVERTER_KEYS, STATION_DATE_KEYS
from tests.compare import assert_same_rows
from tests.fleet import NOW, Fleet, collect_sorted_rows
from tests.plans import execute_and_get_plan, get_shuffle_row_counts

VALUE_COLUMNS = ["report_date", *HISTORY_VERSIONS.precedence]
DAYS_AGO = (*range(1, 400, 37), 19_752, 19_753, 30_000)


@pytest.fixture
def sources(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, fleet = random.Random(3), Fleet()
    for _ in range(1500):
        inverter_key = rng.choice([None, 1, 2, 3]), rng.choice(
            [None, "", "A", "a", "光"]
        )
        energy, capacity = rng.choices([None, math.nan, math.inf, -1, 0, 5, 7], k=2)
        loaded_at = NOW - timedelta(hours=rng.randrange(2))
        fleet.history(
            *inverter_key, rng.choice(DAYS_AGO), energy, capacity, loaded=loaded_at
        )
    fleet.rows["inverter_day"].append((1, "A", None, 100.0, 400.0, NOW))
    for days_ago in DAYS_AGO[1:]:
        fleet.log(1 + days_ago % 2, days_ago, loss=days_ago)
    return fleet.sources(spark)


def test_pack_unpack_round_trip(sources):
    history_df = sources["inverter_day"].select(
        *HISTORY_INVERTER_KEYS, "report_date", "loaded_at"
    )
    assert_same_rows(
        unpacked(pack_runs(history_df, HISTORY_INVERTER_KEYS), VALUE_COLUMNS[:2]),
        history_df,
    )


def test_runs_hold_the_current_versions(sources):
    runs_df = HISTORY_VERSIONS.current_in_runs(sources["inverter_day"])
    assert_same_rows(
        unpacked(runs_df, VALUE_COLUMNS),
        HISTORY_VERSIONS.current(sources["inverter_day"]),
    )


def test_hash_collisions_do_not_merge_inverters(sources, monkeypatch):
    monkeypatch.setattr(F, "hash", lambda *keys: F.lit(0))
    test_runs_hold_the_current_versions(sources)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_calendar_lookup_on_runs_matches_regular_join(sources, how):
    current_df = HISTORY_VERSIONS.current(sources["inverter_day"])
    log_df = sources["station_day"].select(*STATION_DATE_KEYS, "limit_power")
    for runs_df in (
        row_operations.pack_by_period(current_df, HISTORY_INVERTER_KEYS),
        HISTORY_VERSIONS.current_in_runs(sources["inverter_day"]),
    ):
        joined_df = row_operations.join_by_station_day(
            runs_df, log_df, how, unpack=VALUE_COLUMNS
        )
        assert_same_rows(joined_df, current_df.join(log_df, STATION_DATE_KEYS, how))


def test_repartition_colocates_small_stations_and_splits_skewed_station(
    spark, monkeypatch
):
    monkeypatch.setattr(row_operations, "ROWS_PER_TASK", 1000)
    station = F.when(F.col("id") < 5000, 0).otherwise(1 + F.col("id") % 100)
    skewed_df = spark.range(10_000).select(station, "id").toDF(*HISTORY_INVERTER_KEYS)
    result_df = row_operations.repartition_by_keys(
        skewed_df, HISTORY_INVERTER_KEYS, pytest.fail, near=["station_code"]
    )
    station_partitions = set(
        collect_sorted_rows(result_df.select("station_code", F.spark_partition_id()))
    )
    assert sum(station == 0 for station, _ in station_partitions) >= 10
    assert sum(station == 1 for station, _ in station_partitions) == 1


def test_hot_key_is_deduplicated_before_shuffle(spark, monkeypatch):
    fleet = Fleet()
    for energy in range(5000):
        fleet.history(1, "repeated", 1, energy)
    monkeypatch.setattr(row_operations, "ROWS_PER_TASK", 1000)
    runs_df = HISTORY_VERSIONS.current_in_runs(
        fleet.sources(spark)["inverter_day"].coalesce(2)
    )
    assert (
        max(get_shuffle_row_counts(execute_and_get_plan(runs_df), "device_code")) <= 2
    )
    assert collect_sorted_rows(
        unpacked(runs_df, VALUE_COLUMNS), "inverter_actual_power"
    ) == [(4999,)]


def test_inverter_performance_is_exact_median_across_runs(spark):
    yields_df = spark.range(400, numPartitions=7).select(
        F.lit(1).alias("station_code"),
        F.floor(F.pow("id", 0.6)).cast("string").alias("device_code"),
        F.when(F.col("id") % 7 > 0, F.pmod(F.hash("id"), F.lit(20)) / 3).alias(
            "own_hours"
        ),
        F.lit(False).alias("curtailed"),
        F.lit(1.0).alias("irradiation"),
    )
    expected_df = yields_df.groupBy(HISTORY_INVERTER_KEYS).agg(
        F.median("own_hours").alias("own_performance"), F.count("*").alias("own_days")
    )
    assert_same_rows(FleetYieldModel.fit(yields_df).inverters, expected_df)
