"""Query plan regression tests for large and skewed data."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridshade.analytics import inverter_yield
from gridshade.operators import hours
from gridshade.operators.rows import explode_copies
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.plans.estimate import Estimate
from gridshade.plans.extract import Extract, StagingArea
from gridshade.schemas import STATION_AS_OF_KEYS, STATION_DATE_KEYS
from gridshade.sources.tables import Sources
from tests.compare import assert_same_rows
from tests.fleet import CLOCK, Fleet, collect_sorted_rows
from tests.plans import (
    BROADCAST_DISABLED_CONF,
    execute_and_get_plan,
    find_file_scans,
    get_shuffle_row_counts,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sources(spark, sample_dir):
    return Sources.from_folder(spark, sample_dir)


def create_single_station_fleet():
    """Create a station with one benchmark inverter and one regular inverter with a 200 kWh loss."""
    fleet = Fleet()
    fleet.curtail(1, range(20, 30))
    fleet.log(1, 1)
    fleet.point(1, 4000)
    for code, benchmark_flag, today_energy in [("B", 1, 500), ("N", 0, 300)]:
        fleet.register(1, code, benchmark_flag)
        fleet.history(1, code, 1, 400)
        fleet.reading(1, code, today_energy)
    return fleet


def test_estimate_avoids_python_udfs_non_equi_joins_and_single_partitions(
    sources, plan_of, written_plans
):
    losses = Estimate.of(sources, CLOCK).losses
    for plan in (plan_of(losses), *map(str, written_plans)):
        assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_push_down_filters_and_prune_columns(sources, written_plans):
    plans = [execute_and_get_plan(Estimate.of(sources, CLOCK).baseline), *written_plans]
    measures = ("limit_power", "qx012_max", "inverter_actual_power")
    scans = [
        scan
        for name in measures
        for plan in plans
        for scan in find_file_scans(plan, name)
    ]
    log, weather, history = (scan.metadata().toString() for scan in scans)
    assert f"GreaterThanOrEqual(report_date,{CLOCK.window_start})" in log
    assert re.search(r"check_status#\d+ = 1", log)
    assert "GreaterThanOrEqual(point_time,2024-01-29T16:00:00Z)" in weather
    assert f"LessThanOrEqual(report_date,{CLOCK.today - timedelta(days=1)})" in history
    assert not re.search("station_name|loaded_at|device_code", log + weather + history)


def test_baseline_applies_partial_top_k_before_window(sources, plan_of):
    assert "row_number(), 7, Partial" in plan_of(Estimate.of(sources, CLOCK).baseline)


@pytest.mark.parametrize("settings", [{}, BROADCAST_DISABLED_CONF])
def test_estimate_scans_history_twice_and_other_sources_once(
    sources, configure, written_plans, settings
):
    configure(settings)
    plans = [
        execute_and_get_plan(Estimate.of(sources, CLOCK.spanning(3)).losses),
        *written_plans,
    ]
    measures = (
        "limit_power qx012_max template_machine daily_gen inverter_actual_power".split()
    )
    scan_counts = [
        sum(len(find_file_scans(plan, name)) for plan in plans) for name in measures
    ]
    assert scan_counts == [1, 1, 1, 1, 2]


def test_history_is_prefiltered_before_shuffle_when_broadcast_is_disabled(
    sources, configure
):
    estimate = Estimate.of(sources, CLOCK)
    history = estimate.history
    dates = estimate.baseline_dates
    with_broadcasts = estimate.baseline_readings
    configure(BROADCAST_DISABLED_CONF)
    readings = hours.baseline_readings(history, dates, estimate.roles)
    (shuffled_count,) = get_shuffle_row_counts(
        execute_and_get_plan(readings), "inverter_actual_power"
    )
    baseline_count = history.join(dates, STATION_DATE_KEYS, "left_semi").count()
    assert shuffled_count < 1.3 * baseline_count < history.count() / 5
    assert_same_rows(readings, with_broadcasts)


def test_only_heavy_tier_is_fitted_and_light_baseline_skips_history(sources, plan_of):
    estimate = Estimate.of(sources, CLOCK)
    assert "inverter_day" not in plan_of(estimate.light_baseline)
    fitted = estimate.yield_lines.join(estimate.tiers, STATION_AS_OF_KEYS)
    assert set(collect_sorted_rows(fitted, "tier")) == {("heavy",)}
    assert fitted.count() == estimate.yield_lines.count()
    plan = plan_of(estimate.heavy_energy, "simple")
    assert plan.index("partial_sum") < plan.index("LeftSemi")


def test_capacity_method_filters_inputs_before_aggregation(sources, plan_of):
    plan = plan_of(Estimate.of(sources, CLOCK).capacity_loss, "simple")
    for measure in ("daily_gen", "template_machine"):
        above_scan = re.split(rf"FileScan parquet \[[^]]*{measure}", plan)[0]
        assert above_scan.rindex("LeftSemi") > above_scan.rindex("partial_sum")


def test_staged_log_is_parsed_once(spark, sources, plan_of, tmp_path, written_plans):
    staging = StagingArea(spark, str(tmp_path))
    staging.write("log", Extract(sources, CLOCK).log)
    estimate = Estimate(staging, CLOCK)
    assert "csv" not in plan_of(estimate.tiers) + plan_of(estimate.tiered_days)
    assert [len(find_file_scans(plan, "limit_power")) for plan in written_plans] == [1]
    staging.write("log", Extract(sources, CLOCK).log.limit(0))
    assert staging.log.isEmpty()


def test_daily_yield_scans_large_history_once(sources, plan_of, configure):
    configure(BROADCAST_DISABLED_CONF)
    history = HISTORY_VERSIONS.current(sources["inverter_day"])
    yields = inverter_yield.compute_daily_yield(
        history, sources["device"], sources["station_day"]
    )
    yields.toArrow()
    final_plan = plan_of(yields, "simple").split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*inverter_actual_power", final_plan))
        == 1
    )
    assert final_plan.count("SortAggregate") == 2


def test_duplicates_are_weighted_to_avoid_join_explosion(spark):
    copies = 50_000

    def duplicate_where(condition):
        copy_count = F.when(F.expr(condition), copies).otherwise(1)
        return lambda df: explode_copies(df.withColumn("copies", copy_count))

    sources = create_single_station_fleet().sources(spark)
    duplicated_sources = sources.transformed(
        station_day=duplicate_where("limit_power = 0"),
        device=duplicate_where("true"),
        inverter_day=duplicate_where("true"),
        inverter_today=duplicate_where("true"),
        irradiance_points=duplicate_where("true"),
    )
    losses = Estimate.of(duplicated_sources, CLOCK).losses
    assert collect_sorted_rows(losses, "limit_power") == [
        (pytest.approx(200 * copies**3),)
    ]


def test_skew_join_splits_large_station_history_across_tasks(spark, plan_of, configure):
    def replicate_devices(code_column):
        def replicate(df):
            replicas = df.withColumn(
                "twin", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
            )
            return replicas.withColumn(
                code_column, F.concat(code_column, "twin")
            ).repartition(8)

        return replicate

    sources = create_single_station_fleet().sources(spark)
    skewed_sources = sources.transformed(
        device=replicate_devices("device_full_code"),
        inverter_day=replicate_devices("device_code"),
        inverter_today=replicate_devices("device_full_code"),
    )
    configure(
        {
            **BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    estimate = Estimate.of(skewed_sources, CLOCK)
    readings = hours.baseline_readings(
        estimate.history, estimate.baseline_dates, estimate.roles
    )
    readings.toArrow()
    assert "skew=true" in plan_of(readings, "simple")
    assert collect_sorted_rows(estimate.losses, "limit_power") == [
        (pytest.approx(200 * 20_000),)
    ]
