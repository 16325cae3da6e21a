"""Detect faults in combiner boxes, weather masts, meters and transformers from daily readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.analytics.maintenance import DEVICE_KEY, match_work_orders
from gridshade.functions.values import is_finite
from gridshade.operators.rows import join_by_station
from gridshade.operators.versions import VersionSpec, with_normalized_codes
from gridshade.scratch import materialize

# A device that is online for fewer minutes in a day is considered offline.
MIN_ONLINE_MINUTES = 720
# Days without data that count as an outage; a single missing day is more often a lost row.
MIN_SILENT_DAYS = 2
# Maximum degrees above a device's own median that weather and load can explain.
MAX_EXCESS_TEMPERATURE = 15
# A panel string below this fraction of its combiner box's median current is faulty.
MIN_STRING_CURRENT_RATIO = 0.6
# Lower temperatures indicate a failed reading.
_MIN_VALID_TEMPERATURE = -90

_FAULT_KEY = [*DEVICE_KEY, "fault_kind"]
_VERSIONS = VersionSpec(
    keys=(*DEVICE_KEY, "report_date"),
    precedence=(
        "loaded_at",
        "online_minutes",
        "max_temperature",
        "string_currents",
        "daily_total",
    ),
)


def get_latest_equipment_readings(equipment_day: DataFrame) -> DataFrame:
    """Return the latest reading per device and day, with invalid values set to null.

    The output includes `is_up`, `daily_total`, `temperature` and `string_share`, the ratio of the
    minimum string current to the median.
    """
    currents = F.sort_array(F.filter("string_currents", is_finite))
    median_current = F.get(currents, (F.array_size(currents) / 2).cast("int"))
    temperature = F.col("max_temperature")
    total = F.col("daily_total")
    return _VERSIONS.current(with_normalized_codes(equipment_day)).select(
        *_VERSIONS.keys,
        (F.col("online_minutes") >= MIN_ONLINE_MINUTES).alias("is_up"),
        F.when(total > 0, total).alias("daily_total"),
        F.when(temperature >= _MIN_VALID_TEMPERATURE, temperature).alias("temperature"),
        F.when(median_current > 0, F.get(currents, 0) / median_current).alias(
            "string_share"
        ),
    )


def find_fault_periods(equipment_day: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Find the "outage", "overheating" and "string_fault" periods for each device.

    `order_id` is the first work order that reported the same fault in time. It is null for faults
    that the maintenance crews missed.
    """
    readings = materialize(get_latest_equipment_readings(equipment_day), "equipment")
    periods = materialize(
        _find_symptom_periods(readings).unionByName(_find_device_outages(readings)),
        "fault-spells",
    )
    return periods.join(
        match_work_orders(periods, work_orders), [*_FAULT_KEY, "first_date"], "left"
    )


def _find_symptom_periods(readings: DataFrame) -> DataFrame:
    """Find consecutive days of overheating or low string current. A missing day ends a period."""
    median_temperature = F.median("temperature").over(Window.partitionBy(DEVICE_KEY))
    fault_conditions = {
        "overheating": F.col("temperature") - median_temperature
        > MAX_EXCESS_TEMPERATURE,
        "string_fault": F.col("string_share") < MIN_STRING_CURRENT_RATIO,
    }
    fault_day_number = F.row_number().over(
        Window.partitionBy(_FAULT_KEY).orderBy("report_date")
    )
    return (
        readings.withColumns(fault_conditions)
        .unpivot(list(_VERSIONS.keys), list(fault_conditions), "fault_kind", "shows")
        .where("shows")
        .withColumn("run", F.date_sub("report_date", fault_day_number))
        .groupBy(*_FAULT_KEY, "run")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        .drop("run")
    )


def _find_device_outages(readings: DataFrame) -> DataFrame:
    """Find consecutive station reporting days when a known device was offline, null or missing."""
    day, is_up = F.col("report_date"), F.col("is_up")
    device_window = Window.partitionBy(DEVICE_KEY).orderBy(day)

    def is_in_gap(date: Column) -> Column:
        return (date >= F.col("since")) & (
            F.col("until").isNull() | (date < F.col("until"))
        )

    gaps = (
        readings.withColumn("ups", F.count_if(is_up).over(device_window))
        .withColumn("next_day", F.lead(day).over(device_window))
        .groupBy(*DEVICE_KEY, "ups")
        .agg(
            F.min(F.when(is_up, day + 1).otherwise(day)).alias("since"),
            F.max_by("next_day", day).alias("until"),
            F.bool_or(~is_up).alias("was_offline"),
        )
        .where(is_in_gap(F.col("since")))
    )
    stations = readings.groupBy("station_code").agg(
        F.collect_set(day).alias("reporting_days")
    )
    return (
        join_by_station(gaps, stations, ["station_code"])
        .withColumn("missed", F.filter("reporting_days", is_in_gap))
        .where(F.col("was_offline") | (F.array_size("missed") >= MIN_SILENT_DAYS))
        .select(
            *DEVICE_KEY,
            F.lit("outage").alias("fault_kind"),
            F.array_min("missed").alias("first_date"),
            F.array_max("missed").alias("last_date"),
        )
    )
