"""Validate models and sketches, which are approximate, against brute force or holdout data."""

import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridshade.analytics import fleet_sketches
from gridshade.models.equipment_health import health_scores
from gridshade.models.inverter_factors import inverter_factors
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.queries import inverters, models
from gridshade.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql, run_reference_query
from tests.fleet import Fleet, day, collect_sorted_rows
from tests.messy_fleet import generate_messy_fleet

HOLDOUT_START_DATE = day(14)
INVERTER_DAY_KEYS = ["station_code", "device_code", "report_date"]


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_yields(data_dir):
    return run_reference_query("inverter_daily_yield", data_dir).to_pandas()


def get_sorted_keys(pdf, columns):
    return sorted(pdf[columns].itertuples(index=False, name=None))


@pytest.mark.parametrize(
    "query",
    [
        models.robust_yield_model,
        models.inverter_factor_model,
        models.fleet_yield_model,
        models.curtailed_day_classifier,
        models.curtailment_pattern_clusters,
        models.equipment_health_score,
        inverters.approx_hours_quantiles,
        inverters.approx_producing_inverters,
    ],
)
def test_empty_sources_return_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_robust_regression_matches_brute_force_minimum_mae(spark, data_dir):
    yields = get_reference_yields(data_dir)
    uncurtailed = yields[yields.curtailed.eq(False)]
    daily_energy = uncurtailed.groupby(
        ["station_code", "report_date", "irradiation"], as_index=False
    ).energy.sum()
    points_by_station = {
        station: (points.irradiation.to_numpy(), points.energy.to_numpy())
        for station, points in daily_energy.groupby("station_code")
        if points.irradiation.nunique() >= 3
    }
    fits = models.robust_yield_model(spark, data_dir).collect()
    assert sorted(fit.station_code for fit in fits) == sorted(points_by_station)
    for fit in fits:
        x, y = points_by_station[fit.station_code]
        min_mae = min(
            np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
            for i, j in combinations(range(len(x)), 2)
            if x[i] != x[j]
        )
        mae = np.abs(y - fit.intercept - fit.slope * x).mean()
        assert fit.free_days == len(x)
        assert fit.mean_abs_error == pytest.approx(mae) == min_mae


def fit_reference_factors(hours):
    """Fit one station's `{(inverter, date): hours}` in ten iterations, normalizing after each."""
    dates_by_inverter = defaultdict(list)
    inverters_by_date = defaultdict(list)
    for inverter, date in hours:
        dates_by_inverter[inverter].append(date)
        inverters_by_date[date].append(inverter)
    factors = dict.fromkeys(dates_by_inverter, 1.0)
    for _ in range(10):
        day_effects = {
            date: sum(hours[i, date] for i in codes) / sum(factors[i] for i in codes)
            for date, codes in inverters_by_date.items()
        }
        factors = {
            inverter: sum(hours[inverter, d] for d in dates)
            / sum(day_effects[d] for d in dates)
            for inverter, dates in dates_by_inverter.items()
        }
        mean = statistics.fmean(factors.values())
        factors = {inverter: value / mean for inverter, value in factors.items()}
    return [
        (inverter, len(dates_by_inverter[inverter]), value)
        for inverter, value in factors.items()
    ]


@pytest.mark.parametrize("max_inverters_per_task", [5000, 6])
def test_single_task_and_distributed_factors_match_reference(
    spark, data_dir, max_inverters_per_task
):
    yields = get_reference_yields(data_dir)
    expected = [
        {
            "station_code": station,
            "device_code": code,
            "free_days": day_count,
            "factor": factor,
        }
        for station, station_yields in yields[yields.curtailed.eq(False)].groupby(
            "station_code"
        )
        for code, day_count, factor in fit_reference_factors(
            station_yields.set_index(["device_code", "report_date"]).own_hours.to_dict()
        )
    ]
    factors_df = inverter_factors(
        inverters.inverter_daily_yield(spark, data_dir),
        max_inverters_per_task=max_inverters_per_task,
    )
    assert_same_rows(factors_df, pa.Table.from_pylist(expected))


def test_fleet_yield_model_beats_global_ratio_baseline_on_holdout(spark, data_dir):
    yields = get_reference_yields(data_dir).dropna(subset="irradiation")
    holdout = yields[yields.report_date >= HOLDOUT_START_DATE]
    training = yields[
        (yields.report_date < HOLDOUT_START_DATE) & yields.curtailed.eq(False)
    ]
    predictions = models.fleet_yield_model(spark, data_dir).toArrow().to_pandas()
    assert get_sorted_keys(predictions, INVERTER_DAY_KEYS) == get_sorted_keys(
        holdout, INVERTER_DAY_KEYS
    )
    assert (
        np.isfinite(predictions.predicted_hours).all()
        and (predictions.predicted_hours >= 0).all()
    )

    uncurtailed = holdout[holdout.curtailed.eq(False)]
    uncurtailed = uncurtailed.merge(
        predictions[[*INVERTER_DAY_KEYS, "predicted_hours"]]
    )
    baseline_hours = (
        uncurtailed.irradiation * (training.own_hours / training.irradiation).median()
    )

    def median_relative_error(hours):
        return (hours / uncurtailed.own_hours - 1).abs().median()

    assert median_relative_error(
        uncurtailed.predicted_hours
    ) <= 0.8 * median_relative_error(baseline_hours)


def test_unseen_inverters_fall_back_to_station_then_fleet_ratio(spark, tmp_path):
    fleet = Fleet()
    for station, energy in [(1, 240), (2, 320), (3, 360), (4, None)]:
        for days_ago in (20, 5):
            fleet.log(station, days_ago, irradiation=4.0)
        fleet.history(station, "old", 20, energy)
        fleet.history(station, "new", 5, 1)
    predictions_df = models.fleet_yield_model(spark, fleet.write(tmp_path))
    hours = dict(collect_sorted_rows(predictions_df, "station_code", "predicted_hours"))
    assert hours == pytest.approx({1: 2.4, 2: 3.2, 3: 3.6, 4: 3.2})


def test_classifier_meets_auc_threshold_on_holdout(spark, data_dir):
    yields = get_reference_yields(data_dir).dropna(subset="benchmark_hours")
    holdout = yields[
        (yields.inverter_role == "ordinary")
        & (yields.report_date >= HOLDOUT_START_DATE)
    ]
    columns = ["station_code", "report_date", "curtailed"]
    scored = models.curtailed_day_classifier(spark, data_dir).toArrow().to_pandas()
    assert get_sorted_keys(scored, columns) == get_sorted_keys(
        holdout[columns].drop_duplicates(), columns
    )
    assert scored.score.between(0, 1).all()

    labelled = scored.dropna(subset="curtailed")
    is_curtailed = labelled.curtailed.astype(bool)
    positives = is_curtailed.sum()
    negatives = (~is_curtailed).sum()
    u_statistic = (
        labelled.score.rank()[is_curtailed].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.85


def test_classifier_falls_back_to_shortfall_without_training_data(spark, tmp_path):
    fleet = Fleet()
    fleet.register(1, "B", 1)
    fleet.register(1, "N", 0)
    for days_ago, energy in [(2, 100), (1, 450)]:
        fleet.history(1, "B", days_ago, 400)
        fleet.history(1, "N", days_ago, energy)
    scored_df = models.curtailed_day_classifier(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(scored_df) == [
        (1, day(2), None, 0.75),
        (1, day(1), None, 0.0),
    ]


def test_holdout_targets_do_not_leak_into_predictions(spark, messy_dir, tmp_path):
    def is_holdout(row):
        return row[2] is not None and row[2] >= HOLDOUT_START_DATE

    def assert_predictions_unchanged(query, modified_dir):
        expected_df = query(spark, messy_dir).drop("curtailed", "own_hours")
        assert_same_rows(
            query(spark, modified_dir).select(expected_df.columns), expected_df
        )

    fleet = generate_messy_fleet(seed=1)
    fleet.rows["station_day"] = [
        (*row[:4], float(not row[4]), *row[5:]) if is_holdout(row) else row
        for row in fleet.rows["station_day"]
    ]
    assert_predictions_unchanged(
        models.curtailed_day_classifier, fleet.write(tmp_path / "labels")
    )
    fleet.rows["inverter_day"] = [
        (*row[:4], row[4] * 3, row[5]) if is_holdout(row) and row[4] else row
        for row in fleet.rows["inverter_day"]
    ]
    assert_predictions_unchanged(
        models.fleet_yield_model, fleet.write(tmp_path / "energy")
    )


def test_health_scores_detect_each_fault_type(spark):
    output_profiles = {
        **{f"sound-{i}": lambda days_ago: 1 for i in range(6)},
        "throttled": lambda days_ago: 0.3 if days_ago % 2 else 1,
        "weak": lambda days_ago: 0.75,
        "fading": lambda days_ago: 0.8 + days_ago / 200,
        "erratic": lambda days_ago: 1.25 if days_ago % 4 else 0.75,
        "spiking": lambda days_ago: 1 if days_ago % 10 else 900,
        "flaky": lambda days_ago: 0 if 10 <= days_ago < 25 else 1,
        "stopped": lambda days_ago: 0 if days_ago < 3 else 1,
    }
    fleet = Fleet()
    fleet.register(1, "never-seen", 0)
    for days_ago in range(1, 41):
        fleet.log(1, days_ago, loss=days_ago % 2)
        for code, output_ratio in output_profiles.items():
            fleet.history(
                1, code, days_ago, (300 + 5 * days_ago) * output_ratio(days_ago)
            )
    sources = fleet.sources(spark)
    history_df = HISTORY_VERSIONS.current(sources["inverter_day"])
    scores_df = health_scores(history_df, sources["device"], sources["station_day"])
    by_device = {row.device_code: row for row in scores_df.collect()}

    assert (
        by_device["sound-0"].health_score
        == by_device["throttled"].health_score
        == pytest.approx(100)
    )
    assert by_device["weak"].peer_performance == pytest.approx(0.75)
    assert by_device["fading"].monthly_trend == pytest.approx(-0.15)
    assert by_device["erratic"].volatility > 0.2
    assert by_device["spiking"].sound_readings == pytest.approx(0.9)
    assert by_device["flaky"].availability == pytest.approx(25 / 40)
    grades = {
        code: by_device[code].grade for code in ("sound-0", "weak", "flaky", "stopped")
    }
    assert grades == {
        "sound-0": "healthy",
        "weak": "watch",
        "flaky": "poor",
        "stopped": "down",
    }
    assert (by_device["never-seen"].health_score, by_device["never-seen"].grade) == (
        0,
        "silent",
    )


def test_device_code_variants_do_not_create_extra_inverters_or_outages(spark, tmp_path):
    fleet = Fleet()
    fleet.register(1, "INV-1", 0)
    fleet.register(1, "inv-2 ", 0)
    for days_ago in range(1, 21):
        fleet.log(1, days_ago)
        fleet.history(
            1, {7: "inv-1", 1: " INV-1 "}.get(days_ago, "INV-1"), days_ago, 0.2
        )
        fleet.history(1, "INV-2", days_ago, 0.2)
    fleet.history(1, "XYZ", 15, 0.2)
    scores_df = models.equipment_health_score(spark, fleet.write(tmp_path))
    assert collect_sorted_rows(
        scores_df, "device_code", "producing_days", "peer_performance", "grade"
    ) == [
        ("INV-1", 20, 1, "healthy"),
        ("XYZ", 1, 1, "unproven"),
        ("inv-2 ", 20, 1, "healthy"),
    ]


def test_fleet_yield_model_does_not_clip_implausible_hours(spark, tmp_path):
    fleet = Fleet()
    for days_ago in range(1, 20):
        fleet.log(1, days_ago)
        fleet.history(1, "A", days_ago, 320, capacity=10)
    fleet.history(1, "new", 1, 320, capacity=10)
    fleet.log(2, 1)
    fleet.history(2, "new", 1, 320, capacity=10)
    predictions_df = models.fleet_yield_model(spark, fleet.write(tmp_path))
    assert set(collect_sorted_rows(predictions_df, "predicted_hours")) == {(32,)}


def load_producing_readings(data_dir):
    predicate = "isfinite(inverter_actual_power) AND inverter_actual_power > 0"
    return run_sql(f"FROM inverter_day WHERE {predicate}", data_dir).to_pandas()


def test_hours_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    readings = load_producing_readings(data_dir)
    readings = readings[
        readings.device_capacity.between(0, np.inf, inclusive="neither")
    ]
    all_hours = readings.inverter_actual_power / readings.device_capacity
    hours_by_date = all_hours.groupby(readings.report_date)
    actual = inverters.approx_hours_quantiles(spark, data_dir).collect()
    assert {
        row.report_date: row.readings for row in actual
    } == hours_by_date.size().to_dict()
    for row in actual:
        daily_hours = hours_by_date.get_group(row.report_date)
        for name, rank in fleet_sketches.QUANTILES.items():
            assert (daily_hours < row[name]).mean() <= rank + 0.01
            assert (daily_hours <= row[name]).mean() >= rank - 0.01


def test_inverter_counts_are_within_five_percent(spark, data_dir):
    readings = load_producing_readings(data_dir).dropna(subset=INVERTER_DAY_KEYS)
    inverter_ids = readings.groupby(["station_code", "device_code"]).ngroup()
    actual = inverters.approx_producing_inverters(spark, data_dir).collect()
    counts = readings.report_date.value_counts().to_dict()
    assert {row.report_date: row.readings for row in actual} == counts
    for row in actual:
        for estimate, lookback_days in [
            (row.inverters_day, 0),
            (row.inverters_window, 60),
        ]:
            window_start = row.report_date - timedelta(days=lookback_days)
            exact = inverter_ids[
                readings.report_date.between(window_start, row.report_date)
            ].nunique()
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_large_inverter_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    day_df = read_table(spark, sample_dir, "inverter_day").where(
        F.col("report_date") == day(9)
    )
    large_df = day_df.withColumn(
        "twin", F.explode(F.sequence(F.lit(1), F.lit(80)))
    ).withColumn("device_code", F.concat("device_code", F.lit("/"), "twin"))
    original = fleet_sketches.count_producing_inverters(large_df.coalesce(1)).first()
    duplicated = fleet_sketches.count_producing_inverters(
        large_df.union(large_df).repartition(7)
    ).first()
    exact = (
        large_df.where("inverter_actual_power > 0")
        .select(INVERTER_DAY_KEYS)
        .dropna()
        .distinct()
        .count()
    )
    assert (
        original.inverters_day
        == duplicated.inverters_day
        == pytest.approx(exact, rel=0.05)
    )
    assert original.inverters_window == duplicated.inverters_window
