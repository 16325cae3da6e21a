"""Test that joins skewed by one large station are split across tasks, even in materialized steps."""

import re
from itertools import product

import pytest

from gridshade import scratch
from gridshade.operators import scope
from gridshade.plans.estimate import Estimate
from gridshade.queries.catalog import all_queries
from gridshade.sources.tables import Sources
from tests.fleet import CLOCK, Fleet
from tests.plans import execute_and_get_plan, get_metric, nodes

NUM_INVERTERS = 4000

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def giant_dir(spark, tmp_path_factory):
    fleet = Fleet()
    folder = tmp_path_factory.mktemp("giant")
    fleet.curtail(1, range(20, 30))
    fleet.point(1, 4000)
    for days_ago in (1, 15):
        fleet.log(1, days_ago)
    for i, benchmark_flag in product(range(NUM_INVERTERS), (0, 1)):
        code = f"{benchmark_flag}-{i * 7919:x}"
        fleet.register(1, code, benchmark_flag)
        fleet.reading(1, code, 300 + 200 * benchmark_flag + i / 1000)
        for days_ago in (1, 15):
            fleet.history(1, code, days_ago, 400 + i / 1000)
    for name in fleet.rows:
        fleet.sources(spark)[name].repartition(4).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def get_skew_join_flags(df):
    """Execute `df` and yield the join keys and AQE skew flag of each large station-level join."""
    for join in nodes(execute_and_get_plan(df), "Join"):
        join_keys = re.sub(r"#\d+L?", "", join.leftKeys().mkString(", "))
        # The Bloom filter is broadcast, so probing it requires no shuffle.
        is_station_join = "device" not in join_keys and join_keys != "bloom_block"
        if is_station_join and get_metric(join, "numOutputRows") >= NUM_INVERTERS:
            yield join_keys, join.isSkewJoin()


@pytest.mark.parametrize(
    ("name", "joins"),
    [
        ("curtailment_loss", 3),
        ("expected_generation", 5),
        ("inverter_loss_ranking", 4),
        ("loss_baseline_sensitivity", 5),
        ("benchmark_throttling_check", 1),
        ("inverter_relative_performance", 3),
        ("fleet_yield_model", 4),
        ("equipment_health_score", 2),
    ],
)
def test_skewed_station_joins_are_split(
    spark, giant_dir, configure, monkeypatch, name, joins
):
    skew_flags = []
    write_through = scratch.write_through

    def spy_write_through(df, path):
        skew_flags.extend(get_skew_join_flags(df))
        return write_through(df, path)

    monkeypatch.setattr(scratch, "write_through", spy_write_through)
    configure(SKEW_JOIN_CONF)
    skew_flags.extend(get_skew_join_flags(all_queries()[name](spark, giant_dir)))
    assert [join_keys for join_keys, is_split in skew_flags if not is_split] == []
    assert len(skew_flags) >= joins


def test_skewed_join_of_outages_and_active_days_is_split(
    spark, giant_dir, configure, capsys
):
    configure(SKEW_JOIN_CONF)
    outages_df = all_queries()["inverter_outage_spells"](spark, giant_dir)
    outages_df.toArrow()
    outages_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_naive_join_with_aggregate_is_not_split(spark, giant_dir, configure):
    configure(SKEW_JOIN_CONF)
    sources = Sources.from_folder(spark, giant_dir)
    stations_df = scope.curtailed_stations(sources["station_day"], CLOCK)
    joined_df = Estimate.of(sources, CLOCK).history.join(stations_df, "station_code")
    assert list(get_skew_join_flags(joined_df)) == [("station_code", False)]
