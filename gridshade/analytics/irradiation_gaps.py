"""Impute daily station irradiation where the logged value is missing or invalid."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import (
    summarize_station_log,
    filter_benchmark_inverters,
    sanitize_irradiation,
    compute_daily_benchmark_hours,
    producing_days,
)
from gridshade.functions.values import all_not_null
from gridshade.operators.rows import exact_median
from gridshade.operators.versions import HISTORY_VERSIONS, VersionSpec
from gridshade.schemas import (
    HISTORY_INVERTER_KEYS,
    INVERTER_KEYS,
    STATION_DATE_KEYS,
    WEATHER_MAST_DEVICE_TYPE,
)
from gridshade.scratch import materialize
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.sources.tables import Sources

_MAST_VERSIONS = VersionSpec(
    HISTORY_VERSIONS.keys, precedence=("loaded_at", "daily_total")
)


def fill_irradiation_gaps(
    sources: Sources,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return `irradiation` in kWh/m² and its `origin` for each logged station and day in a period.

    The first valid value is used, in this order:

    - "log": the maximum value in the approved log.
    - "mast": the median across the weather masts.
    - "benchmark": the benchmark inverters' hours times the station's median irradiation per hour,
      computed over days with a log or mast value.

    If no value is valid, the origin is "none".
    """
    if first_day > last_day:
        raise ValueError("the period must not end before it starts")

    def read_period(name: str) -> DataFrame:
        return sources[name].where(F.col("report_date").between(first_day, last_day))

    stations = (
        sources["station_day"]
        .where(all_not_null("station_code"))
        .select("station_code")
    )
    dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    # Ordinary inverters make up most of the history, so drop them before the deduplication sort.
    readings = filter_benchmark_inverters(
        read_period("inverter_day"), sources["device"], settings
    )
    benchmark_hours = compute_daily_benchmark_hours(
        producing_days(HISTORY_VERSIONS.current(readings))
    )
    station_days = (
        stations.distinct()
        .withColumn("report_date", dates)
        .join(
            summarize_station_log(read_period("station_day")), STATION_DATE_KEYS, "left"
        )
        .join(
            _compute_mast_irradiation(read_period("equipment_day"), sources["device"]),
            STATION_DATE_KEYS,
            "left",
        )
        .join(benchmark_hours, STATION_DATE_KEYS, "left")
    )

    irradiation_per_hour = F.try_divide(
        F.coalesce("irradiation", "mast"), "benchmark_hours"
    )
    candidates = {
        "log": F.col("irradiation"),
        "mast": F.col("mast"),
        "benchmark": sanitize_irradiation(F.col("benchmark_hours") * F.col("factor")),
    }
    origins = (
        F.when(value.isNotNull(), origin) for origin, value in candidates.items()
    )
    factor = F.median(irradiation_per_hour).over(Window.partitionBy("station_code"))
    return station_days.withColumn("factor", factor).select(
        *STATION_DATE_KEYS,
        F.coalesce(*candidates.values()).alias("irradiation"),
        F.coalesce(*origins, F.lit("none")).alias("origin"),
    )


def _compute_mast_irradiation(equipment_day: DataFrame, device: DataFrame) -> DataFrame:
    masts = (
        device.where(F.col("device_type_code") == WEATHER_MAST_DEVICE_TYPE)
        .select(INVERTER_KEYS)
        .distinct()
    )
    mast_readings = equipment_day.join(
        masts.toDF(*HISTORY_INVERTER_KEYS), HISTORY_INVERTER_KEYS, "left_semi"
    )
    total = sanitize_irradiation(F.col("daily_total")).alias("total")
    totals = materialize(
        _MAST_VERSIONS.current(mast_readings).select(*STATION_DATE_KEYS, total),
        "mast-totals",
    )
    return exact_median(totals, STATION_DATE_KEYS, "total", "mast")
