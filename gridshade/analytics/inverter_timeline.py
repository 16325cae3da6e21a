"""Capacity and outage periods per inverter, from the latest version of each historical reading."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridshade.operators.rows import join_by_station, with_computed_once
from gridshade.schemas import HISTORY_INVERTER_KEYS
from gridshade.scratch import materialize

_DAYS_PER_MASK = 64


def build_capacity_periods(current_history: DataFrame) -> DataFrame:
    """Build constant-capacity periods per inverter; `valid_to` is exclusive, and null if open."""
    inverter_window = _inverter_date_window()
    unbounded_window = inverter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = F.col("device_capacity")
    period_starts = (
        current_history.where(capacity > 0)
        .withColumns(
            {
                "continues": F.lag(capacity).over(inverter_window).eqNullSafe(capacity),
                "position": F.row_number().over(inverter_window),
                "end": F.count("*").over(unbounded_window) + 1,
            }
        )
        .where(~F.col("continues"))
    )
    next_start = F.coalesce(F.lead("position").over(inverter_window), "end")
    return period_starts.select(
        *HISTORY_INVERTER_KEYS,
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(inverter_window).alias("valid_to"),
        capacity,
        (next_start - F.col("position")).alias("readings"),
    )


def find_outage_periods(current_history: DataFrame) -> DataFrame:
    """Find periods when a station produced but one of its previously active inverters did not.

    The history is scanned once to build bitmasks of each inverter's producing days. Only the gaps
    between those days are compared with the station's active days, so the cost scales with the
    number of readings rather than with inverters times days.
    """
    offset = F.pmod(F.unix_date("report_date"), F.lit(_DAYS_PER_MASK))
    mask = F.col("mask")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
    inverter_masks = materialize(
        current_history.where(F.col("inverter_actual_power") > 0)
        .groupBy(
            *HISTORY_INVERTER_KEYS,
            F.date_sub("report_date", offset).alias("mask_start"),
        )
        .agg(F.bit_or(day_bit).alias("mask")),
        "producing-days",
    )
    station_masks = inverter_masks.groupBy("station_code", "mask_start").agg(
        F.bit_or(mask).alias("mask")
    )
    active_days = (
        _days_in(station_masks, mask)
        .groupBy("station_code")
        .agg(F.sort_array(F.collect_list("report_date")).alias("active_days"))
    )

    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    run_ends = mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    last_up = F.col("report_date")
    next_up = F.col("next_up")
    gaps = (
        _days_in(inverter_masks, run_starts.bitwiseOR(run_ends))
        .withColumn("ends_run", F.bit_get(run_ends, "offset") == 1)
        .withColumn("next_up", F.lead(last_up).over(_inverter_date_window()))
        .where(
            F.col("ends_run") & (next_up.isNull() | (F.datediff(next_up, last_up) > 1))
        )
    )
    # The inverter produced on the dates bounding a gap, so both are in its station's active days.
    recovery_index = F.array_position("active_days", next_up) - 1
    indexed_gaps = with_computed_once(
        join_by_station(gaps, active_days, ["station_code"]),
        start=F.array_position("active_days", last_up).cast("int"),
        end=F.coalesce(recovery_index, F.array_size("active_days")).cast("int"),
    )
    start, end = F.col("start"), F.col("end")
    return indexed_gaps.where(end > start).select(
        *HISTORY_INVERTER_KEYS,
        F.get("active_days", start).alias("first_date"),
        F.get("active_days", end - 1).alias("last_date"),
        (end - start).cast("bigint").alias("outage_days"),
        next_up.isNull().alias("ongoing"),
    )


def _days_in(masks: DataFrame, bits: Column) -> DataFrame:
    """Explode `bits` into one row per set bit, with its `offset` and `report_date`."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1)))
    set_bits = masks.withColumn("offset", offsets).where(F.bit_get(bits, "offset") == 1)
    return set_bits.withColumn("report_date", F.date_add("mask_start", "offset"))


def _inverter_date_window() -> WindowSpec:
    return Window.partitionBy(HISTORY_INVERTER_KEYS).orderBy("report_date")
