"""Tests that the sorted merge of days and sensors selects the same baseline as an all-pairs join."""

import random
from bisect import bisect_left

from pyspark.sql import functions as F

from gridshade.operators import baseline, candidates, yield_model
from gridshade.operators.neighbours import join_neighbours
from gridshade.plans.estimate import Estimate
from gridshade.schemas import LONG, table_schema
from tests.fleet import CLOCK, Fleet, create_df, collect_sorted_rows
from tests.plans import BROADCAST_DISABLED_CONF, execute_and_get_plan, get_metric, nodes

COALESCE_DISABLED_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_picks(picks_df):
    deviation = F.when(
        F.col("pick_rule").isin("nearest", "similar"), F.col("qx_deviation")
    )
    exploded_df = baseline.explode_baseline_picks(picks_df).withColumn(
        "deviation", deviation
    )
    return collect_sorted_rows(
        exploded_df, "station_code", "pick_no", "pick_rule", "report_date", "deviation"
    )


def select_baseline_from_all_pairs(estimate):
    non_heavy_df = estimate.tiered_days.where("tier <> 'heavy'")
    unscored_df = yield_model.with_default_scores(
        candidates.join_sensors(non_heavy_df, estimate.sensor_figures)
    )
    pairs_df = estimate.scored_candidates.unionByName(
        unscored_df, allowMissingColumns=True
    )
    return baseline.select_baseline_days(pairs_df)


def test_join_neighbours_handles_range_boundaries_and_ties(spark, configure):
    configure(COALESCE_DISABLED_CONF)
    rng = random.Random(3)
    left_rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(-9, 99)) for _ in range(300)
    ]
    right_rows = [
        (rng.choice([1] * 30 + [2, 4]), rng.randrange(90)) for _ in range(100)
    ]
    expected = []
    for key, x in left_rows:
        sorted_values = sorted(y for right_key, y in right_rows if right_key == key)
        index = bisect_left(sorted_values, x)
        expected += [(key, x, y) for y in sorted_values[max(index - 2, 0) : index + 2]]
    actual_df = join_neighbours(
        create_df(spark, left_rows, table_schema(key=LONG, x=LONG)),
        create_df(spark, right_rows, table_schema(key=LONG, y=LONG)),
        ["key"],
        (F.col("x"), F.col("y")),
        reach=2,
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_every_selection_rule_matches_all_pairs_reference(spark, configure):
    configure(COALESCE_DISABLED_CONF)
    rng, fleet = random.Random(7), Fleet()
    reading_generators = [
        lambda: rng.uniform(500, 9000),
        lambda: rng.choice([0, -4000, 250 * rng.randrange(40)]),
        lambda: rng.uniform(20_000, 30_000),
        lambda: rng.choice([0] * 20 + [4000]),
        lambda: rng.uniform(-9000, -1),
    ]
    for station in range(90):
        fleet.curtail(station, range(25, 25 + (3, 12, 35)[station % 3]))
        for days_ago in rng.choices(range(1, 25), k=rng.choice([1, 2, 20])):
            irradiation = rng.choice([0, -4, rng.randrange(9), rng.uniform(1, 8)])
            fleet.log(
                station,
                days_ago,
                irradiation=irradiation if station % 2 else days_ago / 4,
            )
        for days_ago in range(1, 25):
            fleet.history(station, "A", days_ago, 25 * days_ago + rng.random())
        for sensor in range(rng.choice([0, 3, 14, 15, 60, 60])):
            fleet.point(station, reading_generators[station % 5](), sensor=f"W{sensor}")
    estimate = Estimate.of(fleet.sources(spark), CLOCK)
    actual = collect_picks(estimate.baseline)
    assert {rule for _, _, rule, *_ in actual} == set(baseline.BASELINE_TYPES)
    assert actual == collect_picks(select_baseline_from_all_pairs(estimate))


def test_join_output_scales_linearly_with_days_and_sensors(spark, configure):
    configure(BROADCAST_DISABLED_CONF)
    rng = random.Random(8)
    fleet = Fleet()
    row_count = 3000
    fleet.curtail(1, range(40, 50))
    for sensor in range(row_count):
        fleet.log(1, rng.randrange(1, 40), irradiation=rng.uniform(1, 8))
        fleet.point(1, rng.uniform(1000, 8000), sensor=f"W{sensor}")
    estimate = Estimate.of(fleet.sources(spark), CLOCK)
    joins = nodes(execute_and_get_plan(estimate.baseline), "Join")
    assert (
        row_count
        < max(get_metric(join, "numOutputRows") for join in joins)
        <= 14 * row_count
    )
    assert collect_picks(estimate.baseline) == collect_picks(
        select_baseline_from_all_pairs(estimate)
    )
