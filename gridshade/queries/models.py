"""Model queries over the source tables. Predictive models are evaluated on the last two weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import compute_logged_yield
from gridshade.clock import RunClock
from gridshade.functions.values import all_not_null
from gridshade.models.curtailed_days import score_days
from gridshade.models.curtailment_patterns import cluster_stations
from gridshade.models.equipment_health import health_scores
from gridshade.models.fault_triage import score_reports
from gridshade.models.fleet_yield import FleetYieldModel
from gridshade.models.inverter_factors import inverter_factors
from gridshade.models.robust_yield import robust_yield_lines
from gridshade.operators.scope import approved_log
from gridshade.queries.inverters import inverter_daily_yield
from gridshade.queries.snapshot import SNAPSHOT_CLOCK, read_current_history
from gridshade.schemas import HISTORY_INVERTER_KEYS, STATION_DATE_KEYS
from gridshade.sources.tables import Sources, read_table

HOLDOUT_PERIOD = timedelta(weeks=2)


def equipment_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inverter's health score, grade and underlying metrics."""
    return health_scores(
        read_table(spark, data_dir, "inverter_day"),
        read_table(spark, data_dir, "device"),
        read_table(spark, data_dir, "station_day"),
    )


def robust_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of energy on irradiation for each station."""
    return robust_yield_lines(
        read_current_history(spark, data_dir, together=STATION_DATE_KEYS),
        read_table(spark, data_dir, "station_day"),
    )


def inverter_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each inverter's efficiency, controlling for its station's daily weather."""
    return inverter_factors(_logged_yield(spark, data_dir))


def fleet_yield_model(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return actual and predicted yield hours for the last two weeks, training on earlier data."""

    def load_yields(of_days: Column) -> DataFrame:
        return (
            _logged_yield(spark, data_dir, of_days)
            .where(all_not_null("irradiation"))
            .select(
                *HISTORY_INVERTER_KEYS,
                "report_date",
                "curtailed",
                "own_hours",
                "irradiation"
            )
        )

    is_holdout = F.col("report_date") >= _holdout_start(clock)
    model = FleetYieldModel.fit(load_yields(~is_holdout))
    return model.predict(load_yields(is_holdout)).drop("irradiation")


def curtailed_day_classifier(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return curtailment probability and logged label per station-day for the last two weeks."""
    return score_days(inverter_daily_yield(spark, data_dir), _holdout_start(clock))


def curtailment_pattern_clusters(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Cluster stations that tend to be curtailed on the same days."""
    return cluster_stations(
        approved_log(read_table(spark, data_dir, "station_day"), clock), clock
    )


def work_order_triage(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Score this month's fault reports by confirmation probability, training on earlier reports."""
    return score_reports(
        Sources.from_folder(spark, data_dir), clock.today.replace(day=1)
    )


def _logged_yield(
    spark: SparkSession, data_dir: str, of_days: Column | str = "true"
) -> DataFrame:
    history = read_current_history(spark, data_dir, in_runs=True, of_days=of_days)
    return compute_logged_yield(
        history, read_table(spark, data_dir, "station_day").where(of_days)
    )


def _holdout_start(clock: RunClock) -> date:
    return clock.today - HOLDOUT_PERIOD
