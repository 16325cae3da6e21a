"""Test invariants that the estimate must satisfy for any input."""

from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.operators import scope
from gridshade.plans.estimate import Estimate, latest_versions
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.scratch import materialize
from gridshade.sources.tables import Sources
from tests.compare import assert_same_rows
from tests.fleet import CLOCK

STATION_TABLES = ["station_day", "device", "inverter_day", "inverter_today"]


@pytest.fixture(scope="module")
def sources(spark, messy_dir):
    return Sources.from_folder(spark, messy_dir)


@pytest.fixture(scope="module")
def losses(sources):
    losses_df = materialize(Estimate.of(sources, CLOCK).losses, "losses")
    assert losses_df.select("loss_method").distinct().count() == 2
    return losses_df


def estimate_losses_after_transform(sources, transform, tables):
    return Estimate.of(
        sources.transformed(**dict.fromkeys(tables, transform)), CLOCK
    ).losses


def test_losses_are_independent_of_row_order_partitioning_and_load_time(
    sources, losses
):
    def delay_and_shuffle(df):
        delayed_df = df.withColumn("loaded_at", F.lit(CLOCK.now + timedelta(days=9)))
        return delayed_df.repartition(5).sortWithinPartitions(F.hash(*df.columns))

    result_df = estimate_losses_after_transform(
        sources, delay_and_shuffle, [*STATION_TABLES, "irradiance_points"]
    )
    assert_same_rows(result_df, losses)


def test_losses_are_independent_of_session_config(sources, losses, configure):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(Estimate.of(sources, CLOCK).losses, losses)


def test_stations_are_estimated_independently(sources, losses):
    def filter_stations(df):
        return df.where(F.col("station_code").between(4, 25))

    assert_same_rows(
        estimate_losses_after_transform(sources, filter_stations, STATION_TABLES),
        filter_stations(losses),
    )


def test_doubling_all_energy_doubles_every_loss(sources, losses):
    def double_column(column):
        return lambda df: df.withColumn(column, F.col(column) * 2)

    doubled_sources = sources.transformed(
        inverter_day=double_column("inverter_actual_power"),
        inverter_today=double_column("daily_gen"),
    )
    assert_same_rows(
        Estimate.of(doubled_sources, CLOCK).losses, double_column("limit_power")(losses)
    )


def test_duplicates_do_not_affect_losses_when_using_latest_versions(sources):
    duplicated_sources = sources.transformed(
        **dict.fromkeys(STATION_TABLES, lambda df: df.union(df))
    )
    assert_same_rows(
        Estimate.of(latest_versions(duplicated_sources, CLOCK), CLOCK).losses,
        Estimate.of(latest_versions(sources, CLOCK), CLOCK).losses,
    )


def test_multi_day_run_matches_daily_runs_at_same_time_of_day(sources):
    noon = CLOCK.earlier(hours=8)
    daily_dfs = [
        Estimate.of(sources, noon.earlier(days=days_ago)).losses
        for days_ago in range(3)
    ]
    multi_day_df = Estimate.of(sources, noon.spanning(3)).losses
    assert_same_rows(multi_day_df, reduce(DataFrame.union, daily_dfs))


def test_baseline_days_are_approved_and_uncurtailed(sources):
    eligible_df = sources["station_day"].where(
        scope.is_approved() & ~scope.is_curtailed()
    )
    baseline_dates_df = Estimate.of(sources, CLOCK).baseline_dates
    assert not baseline_dates_df.isEmpty()
    assert baseline_dates_df.join(eligible_df, STATION_DATE_KEYS, "left_anti").isEmpty()


@pytest.mark.parametrize("table", ["irradiance_points", "inverter_day"])
def test_capacity_method_is_independent_of_irradiance_and_history(
    sources, losses, table
):
    def filter_capacity_losses(df):
        return df.where(F.col("loss_method") == "capacity")

    result_df = estimate_losses_after_transform(
        sources, lambda df: df.limit(0), [table]
    )
    assert_same_rows(filter_capacity_losses(result_df), filter_capacity_losses(losses))
