"""Curtailment trends from the station operators' log.

Every job first aggregates the log to one row per station and date, so the size of a station's
window partition is bounded by the number of days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.values import (
    all_not_null,
    finite_or_null,
    is_positive,
    zero_if_null,
)
from gridshade.operators.history import station_energy
from gridshade.operators.scope import is_approved, is_curtailed, log_window
from gridshade.operators.tiers import tier_of
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings


def compute_rolling_tiers(
    station_day: DataFrame, clock: RunClock, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each station's tier and previous-day tier for every day in the clock's date range.

    A curtailed row increments the count on its date and decrements it on leaving the lookback
    window. The running sum of these deltas is then forward-filled over the days between them.
    """
    day_before_start = clock.first_day - timedelta(days=1)
    entry_date = F.greatest("report_date", F.lit(day_before_start))
    exit_date = F.date_add("report_date", clock.lookback_days + 1)
    delta_dates = F.create_map(F.lit(1), entry_date, F.lit(-1), exit_date)
    deltas = (
        log_window(station_day, clock.spanning(clock.days + 1))
        .where(is_approved() & is_curtailed())
        .select("station_code", F.explode(delta_dates).alias("step", "since"))
        .where(F.col("since") <= clock.today)
        .groupBy("station_code", "since")
        .agg(F.sum("step").alias("step"))
    )
    station_window = Window.partitionBy("station_code").orderBy("since")
    intervals = deltas.withColumns(
        {
            "curtailed_days": F.sum("step").over(station_window),
            "until": F.coalesce(
                F.date_sub(F.lead("since").over(station_window), 1), F.lit(clock.today)
            ),
        }
    )
    count = F.col("curtailed_days")
    previous_count = F.when(
        F.col("as_of_date") == F.col("since"), count - F.col("step")
    ).otherwise(count)
    return (
        intervals.where(count > 0)
        .withColumn("as_of_date", F.explode(F.sequence("since", "until")))
        .where(F.col("as_of_date") > day_before_start)
        .select(
            "station_code",
            "as_of_date",
            "curtailed_days",
            tier_of(count, settings).alias("tier"),
            tier_of(previous_count, settings).alias("previous_tier"),
        )
    )


def get_logged_losses(station_day: DataFrame) -> DataFrame:
    """Return the maximum absolute reported `loss` per approved station-day, or 0 if none."""
    return (
        station_day.where(is_approved() & all_not_null(*STATION_DATE_KEYS))
        .groupBy(STATION_DATE_KEYS)
        .agg(zero_if_null(F.max(F.abs(finite_or_null("limit_power")))).alias("loss"))
    )


def find_curtailment_periods(station_day: DataFrame) -> DataFrame:
    """Find each station's periods of consecutive curtailed days, with their total reported loss."""
    station_window = Window.partitionBy("station_code").orderBy("report_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    period_id = F.unix_date("report_date") - F.row_number().over(station_window)
    return (
        get_logged_losses(station_day.where(is_curtailed()))
        .withColumn("episode", period_id)
        .groupBy("station_code", "episode")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("episode_days"),
            F.sum("loss").alias("reported_loss"),
        )
        .drop("episode")
    )


def monthly_curtailment_rate(
    station_day: DataFrame, current_history: DataFrame
) -> DataFrame:
    """Compute the logged loss as a fraction of potential energy, per station and month.

    Only days with both a log entry and production are included.
    """
    daily_energy = station_energy(
        current_history.where(is_positive("inverter_actual_power"))
    )
    potential_energy = F.col("reported_loss") + F.col("energy")
    return (
        daily_energy.join(get_logged_losses(station_day), STATION_DATE_KEYS)
        .groupBy("station_code", F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("counted_days"),
            F.count_if(F.col("loss") > 0).alias("curtailed_days"),
            F.sum("energy").alias("energy"),
            F.sum("loss").alias("reported_loss"),
        )
        .withColumn("curtailment_rate", F.try_divide("reported_loss", potential_energy))
    )
