"""Data quality checks for unenforced assumptions that the estimate makes about its sources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS, RunClock
from gridshade.functions.values import (
    all_not_null,
    relative_deviation,
    finite_or_null,
    is_finite,
    zero_if_null,
    sum_positive,
    sanitize_columns,
    total,
)
from gridshade.operators import scope, versions, weather
from gridshade.operators.rows import repartition_by_keys
from gridshade.schemas import (
    BENCHMARK_FLAG,
    HISTORY,
    INVERTER_KEYS,
    NON_BENCHMARK_FLAG,
    STATION_DATE_KEYS,
)
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.sources import daily_files
from gridshade.sources.tables import Sources

# Each source table's assumed key and the measure column that the estimate uses.
KEYS_AND_MEASURES = {
    "station_day": (versions.LOG_VERSIONS.keys, "resource_value"),
    "device": (versions.REGISTRY_VERSIONS.keys, "device_capacity"),
    "inverter_day": (versions.HISTORY_VERSIONS.keys, "inverter_actual_power"),
    "inverter_today": (versions.LIVE_VERSIONS.keys, "daily_gen"),
    "irradiance_points": (
        ("db_name", "measurement", "sensor_code", "point_time"),
        "qx012_max",
    ),
}


def profile_sources(sources: Sources) -> DataFrame:
    """Return exact counts of null keys, duplicate keys and invalid measures per source table."""
    profiles = (
        profile_table(sources[name], keys, measure).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (keys, measure) in KEYS_AND_MEASURES.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def profile_table(df: DataFrame, keys: tuple[str, ...], measure: str) -> DataFrame:
    """Return one row of data quality counts for a table, shuffling its rows only once."""
    value = finite_or_null(measure)
    copies = F.col("copies")
    has_key = all_not_null(*keys)
    signs = df.select(
        *keys, F.signum(value).cast("int").alias("sign"), F.lit(1).alias("copies")
    )

    def count_by_key_and_sign(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*keys, "sign").agg(F.sum(copies).alias("copies"))

    sign = F.col("sign")
    key_counts = (
        repartition_by_keys(signs, keys, count_by_key_and_sign)
        .groupBy(*keys)
        .agg(
            F.sum(copies).alias("copies"),
            F.sum(F.when(sign.isNull(), copies)).alias("missing_values"),
            F.sum(F.when(sign == 0, copies)).alias("zero_values"),
            F.sum(F.when(sign < 0, copies)).alias("negative_values"),
        )
    )
    return key_counts.agg(
        total(copies).alias("row_count"),
        total(F.when(~has_key, copies)).alias("null_key_rows"),
        F.count_if(has_key & (copies > 1)).alias("repeated_keys"),
        total(F.when(has_key, copies - 1)).alias("surplus_rows"),
        *(
            total(name).alias(name)
            for name in ("missing_values", "zero_values", "negative_values")
        ),
    )


def find_registry_mismatches(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Find inverters whose registry entries don't match one day's readings.

    `finding` names the first check that failed.
    """
    capacity = F.max(finite_or_null("device_capacity"))
    registered = (
        registry.where(all_not_null(*INVERTER_KEYS))
        .groupBy(INVERTER_KEYS)
        .agg(
            F.count("*").alias("registry_rows"),
            capacity.alias("registry_capacity"),
            F.count_if(
                F.col("template_machine").isin(BENCHMARK_FLAG, NON_BENCHMARK_FLAG)
            ).alias("roles"),
        )
    )
    reporting = (
        readings.where(all_not_null(*INVERTER_KEYS))
        .groupBy(INVERTER_KEYS)
        .agg(F.count("*").alias("reading_rows"), capacity.alias("reading_capacity"))
    )
    finding = (
        F.when(F.col("registry_rows").isNull(), "unregistered")
        .when(F.col("reading_rows").isNull(), "silent")
        .when(F.col("registry_rows") > 1, "registered_twice")
        .when(F.col("roles") == 0, "no_role")
        .when(
            F.least(zero_if_null("registry_capacity"), zero_if_null("reading_capacity"))
            <= 0,
            "no_capacity",
        )
        .when(
            F.col("registry_capacity") != F.col("reading_capacity"), "capacity_differs"
        )
    )
    return (
        registered.join(reporting, INVERTER_KEYS, "full")
        .where(finding.isNotNull())
        .select(
            *INVERTER_KEYS,
            finding.alias("finding"),
            zero_if_null("registry_rows").alias("registry_rows"),
            zero_if_null("reading_rows").alias("reading_rows"),
            "registry_capacity",
            "reading_capacity",
        )
    )


def reconcile_live_with_history(
    inverter_day: DataFrame, inverter_today: DataFrame
) -> DataFrame:
    """Count inverters whose latest live and historical energy values match, per station and day.

    Only dates present in both stores are compared.
    """
    keys = ("station_code", "device_code", "report_date")
    version_spec = versions.VersionSpec(keys, ("loaded_at", "energy"))
    history = version_spec.keyed(inverter_day).withColumnRenamed(
        "inverter_actual_power", "energy"
    )
    live = version_spec.keyed(
        inverter_today.withColumnsRenamed(
            {
                "device_full_code": "device_code",
                "data_date": "report_date",
                "daily_gen": "energy",
            }
        )
    )
    # The live store holds only a few days. Collecting them as literals prunes the history scan.
    live_days = [day for (day,) in live.select("report_date").distinct().collect()]
    history = history.where(F.col("report_date").isin(live_days))
    live = live.join(
        history.select("report_date").distinct(), "report_date", "left_semi"
    )

    def get_latest_energy(df: DataFrame, alias: str) -> DataFrame:
        return version_spec.current(df).select(*keys, F.struct("energy").alias(alias))

    in_history = F.col("history").isNotNull()
    in_live = F.col("live").isNotNull()
    energy_matches = F.col("history.energy").eqNullSafe(F.col("live.energy"))
    return (
        get_latest_energy(history, "history")
        .join(get_latest_energy(live, "live"), list(keys), "full")
        .groupBy(STATION_DATE_KEYS)
        .agg(
            F.count_if(~in_live).alias("only_history"),
            F.count_if(~in_history).alias("only_live"),
            F.count_if(in_history & in_live & energy_matches).alias("agreeing"),
            F.count_if(in_history & in_live & ~energy_matches).alias("differing"),
            sum_positive("history.energy").alias("history_energy"),
            sum_positive("live.energy").alias("live_energy"),
        )
    )


def reconcile_sensors_with_log(
    points: DataFrame,
    station_day: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Compare each sensor's daily total with the logged irradiation.

    Baseline matching assumes that the two are equal.
    """
    measured = (
        weather.usable_points(points, utc_offset_hours)
        .groupBy(*weather.SENSOR_KEYS, "local_date")
        .agg(
            F.count_distinct("point_utc").alias("point_times"),
            (F.max("qx012_max") / weather.WH_PER_KWH).alias("sensor_irradiation"),
        )
    )
    logged = (
        station_day.where(scope.is_approved() & is_finite("resource_value"))
        .groupBy("station_code", F.col("report_date").alias("local_date"))
        .agg(F.max("resource_value").alias("logged_irradiation"))
    )
    deviation = relative_deviation("logged_irradiation", "sensor_irradiation")
    return measured.join(logged, ["station_code", "local_date"]).select(
        *measured.columns,
        "logged_irradiation",
        deviation.alias("deviation"),
        F.coalesce(deviation <= settings.max_irradiation_deviation, F.lit(False)).alias(
            "agrees"
        ),
    )


def measure_cache_drift(
    archive: DataFrame, inverter_day: DataFrame, clock: RunClock
) -> DataFrame:
    """Count missing and extra rows in the daily files vs. the source, per cached day and station."""
    cached_days = [
        day
        for day in daily_files.list_stored_days(archive)
        if day >= clock.window_start
    ]
    reading_columns = [
        "cache_date",
        "station_code",
        "device_code",
        "inverter_actual_power",
    ]
    cached = daily_files.get_valid_lines(daily_files.validate_archive(archive))
    source = inverter_day.select(sanitize_columns(HISTORY)).withColumnRenamed(
        "report_date", "cache_date"
    )
    count_diff = F.col("surplus")
    return (
        source.select(*reading_columns, F.lit(1).alias("surplus"))
        .unionByName(cached.select(*reading_columns, F.lit(-1).alias("surplus")))
        .where(F.col("cache_date").isin(cached_days) & all_not_null("station_code"))
        .groupBy(reading_columns)
        .agg(F.sum(count_diff).alias("surplus"))
        .where(count_diff != 0)
        .groupBy("cache_date", "station_code")
        .agg(
            sum_positive(count_diff).alias("missing_rows"),
            sum_positive(-count_diff).alias("extra_rows"),
        )
    )
