"""Outage losses and maintenance metrics. Device codes are matched ignoring case and padding."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshade.analytics.inverter_timeline import find_outage_periods
from gridshade.analytics.inverter_yield import producing_days
from gridshade.functions.values import all_not_null, array_sum, zero_if_null, total
from gridshade.operators.rows import exact_median, join_by_station, join_by_station_day
from gridshade.operators.versions import HISTORY_VERSIONS, with_normalized_codes
from gridshade.schemas import HISTORY_INVERTER_KEYS, STATION_DATE_KEYS
from gridshade.scratch import materialize

# Days of history before an outage used to estimate an inverter's size.
SIZING_DAYS = 60
# Grace period: a work order opened up to this many days after an outage ends still matches it.
REPORTING_DAYS = 3

DEVICE_KEY = HISTORY_INVERTER_KEYS


def estimate_outage_losses(
    inverter_day: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Estimate `lost_energy` per outage period and attach the first matching work order, if any.

    A station's daily `level` is the median yield (energy / capacity) of its inverters. An inverter's
    `size` is its median energy per unit of `level` before the outage. The loss is `size` times the
    sum of `level` over the outage, or null if there are no readings to estimate `size` from.
    """
    latest_records = HISTORY_VERSIONS.current(
        with_normalized_codes(inverter_day), together=DEVICE_KEY
    )
    history = materialize(latest_records.drop("loaded_at"), "history")
    readings = producing_days(history).withColumn(
        "hours", F.col("energy") / F.col("capacity")
    )
    medians = exact_median(
        readings, STATION_DATE_KEYS, "hours", "level", many_groups=True
    )
    station_yields = materialize(medians, "levels")
    outages = materialize(
        find_outage_periods(history).drop("outage_days", "ongoing"), "spells"
    )
    outage_keys = [*DEVICE_KEY, "first_date"]

    sizes = _estimate_inverter_sizes(
        outages, join_by_station_day(readings, station_yields)
    )
    matched_orders = match_work_orders(
        outages.withColumn("fault_kind", F.lit("outage")), work_orders
    )
    yield_series = station_yields.groupBy("station_code").agg(
        F.sort_array(F.collect_list(F.struct("report_date", "level"))).alias("days")
    )
    outage_days = F.filter(
        "days",
        lambda day: day["report_date"].between(F.col("first_date"), F.col("last_date")),
    )
    return (
        join_by_station(outages, yield_series, ["station_code"], "left")
        .select(
            *outage_keys,
            "last_date",
            zero_if_null(array_sum(outage_days["level"])).alias("missed")
        )
        .join(sizes, outage_keys, "left")
        .join(matched_orders, outage_keys, "left")
        .withColumn("lost_energy", F.col("size") * F.col("missed"))
        .select(*outage_keys, "last_date", "lost_energy", "order_id")
    )


def _estimate_inverter_sizes(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the median `size` before each outage, sorting each inverter's readings only once."""
    inverters = (
        readings.withColumn("size", F.try_divide("energy", "level"))
        .where(all_not_null("size"))
        .groupBy(DEVICE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "report_date"))).alias("days")
        )
    )
    pre_outage_days = F.filter(
        "days",
        lambda day: F.datediff("first_date", day["report_date"]).between(
            1, SIZING_DAYS
        ),
    )
    count = F.array_size("sizes")
    median_low, median_high = (
        F.get("sizes", F.shiftright(end, 1)) for end in (count - 1, count)
    )
    return (
        inverters.join(outages, DEVICE_KEY)
        .withColumn("sizes", pre_outage_days["size"])
        .select(
            *DEVICE_KEY, "first_date", (median_low / 2 + median_high / 2).alias("size")
        )
    )


def match_work_orders(fault_periods: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the lowest `order_id` matching each period's device, `fault_kind` and reporting window.

    Fault periods with no matching work order are omitted.
    """
    fault_keys = [*DEVICE_KEY, "fault_kind"]
    deadline = F.date_add("last_date", REPORTING_DAYS)
    return (
        with_normalized_codes(work_orders)
        .groupBy(*fault_keys, "opened_on")
        .agg(F.min("order_id").alias("order_id"))
        .join(fault_periods, fault_keys)
        .where(F.col("opened_on").between(F.col("first_date"), deadline))
        .groupBy(*fault_keys, "first_date")
        .agg(F.min("order_id").alias("order_id"))
    )


def get_device_types(device: DataFrame) -> DataFrame:
    """Return one row per registered device, keeping the lowest type code if it has several."""
    return (
        with_normalized_codes(device, "device_full_code")
        .where(all_not_null(*DEVICE_KEY, "device_type_code"))
        .groupBy(DEVICE_KEY)
        .agg(F.min("device_type_code").alias("device_type_code"))
    )


def merge_orders_into_incidents(
    work_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge each device's overlapping confirmed work orders opened in the period into incidents.

    An order not closed by `last_day` is treated as open through that day. Orders closed before
    they were opened are ignored. Returns each incident's duration in `days` and its `is_open` flag.
    """
    opened_on = F.col("opened_on")
    closed_on = F.col("closed_on")
    is_in_scope = (F.col("status") == "confirmed") & opened_on.between(
        first_day, last_day
    )
    # Pre-aggregate to one row per opening date so the date range bounds each window partition.
    daily_orders = (
        with_normalized_codes(
            work_orders.where(
                is_in_scope & (closed_on.isNull() | (closed_on >= opened_on))
            )
        )
        .groupBy(*DEVICE_KEY, "opened_on")
        .agg(
            F.max(F.least(closed_on, F.lit(last_day))).alias("until"),
            F.bool_or(closed_on.isNull() | (closed_on > last_day)).alias("is_open"),
        )
    )
    device_window = Window.partitionBy(DEVICE_KEY).orderBy(opened_on)
    previous_max_end = F.max("until").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_orders.withColumn("is_new", opened_on > previous_max_end)
        .withColumn("incident", F.count_if("is_new").over(device_window))
        .groupBy(*DEVICE_KEY, "incident")
        .agg(
            (F.datediff(F.max("until"), F.min(opened_on)) + 1).alias("days"),
            F.bool_or("is_open").alias("is_open"),
        )
    )


def compute_reliability_metrics(
    device: DataFrame, work_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute incident counts, downtime, MTTR and MTBF per device type, with durations in days."""
    is_closed = ~F.col("is_open")
    device_metrics = (
        merge_orders_into_incidents(work_orders, first_day, last_day)
        .groupBy(DEVICE_KEY)
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(is_closed).alias("repairs"),
            F.sum("days").alias("fault_days"),
            F.sum(F.when(is_closed, F.col("days"))).alias("repair_days"),
        )
    )
    uptime_days = ((last_day - first_day).days + 1) * F.count("*") - total("fault_days")
    return (
        get_device_types(device)
        .join(device_metrics, DEVICE_KEY, "left")
        .groupBy("device_type_code")
        .agg(
            F.count("*").alias("devices"),
            total("incidents").alias("incidents"),
            (total("incidents") - total("repairs")).alias("open_incidents"),
            total("fault_days").alias("fault_days"),
            F.try_divide(F.sum("repair_days"), F.sum("repairs")).alias(
                "mean_repair_days"
            ),
            F.try_divide(uptime_days, F.sum("incidents")).alias("days_between_faults"),
        )
    )
