"""Predict from device readings which fault reports maintenance crews will confirm.

For each report, the device's readings up to that day give an evidence score for the reported
fault. A logistic regression trained on crew findings learns how to weight that evidence, or its
absence, for each fault kind. No data dated after a report is used in its score, so the score is
point-in-time correct: the same whether computed on the day or backfilled later.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.analytics.auxiliary_faults import (
    MAX_EXCESS_TEMPERATURE,
    get_latest_equipment_readings,
)
from gridshade.analytics.inverter_yield import summarize_station_log
from gridshade.analytics.maintenance import DEVICE_KEY, REPORTING_DAYS, get_device_types
from gridshade.functions.values import all_not_null, zero_if_null
from gridshade.models.logistic import fit_probability
from gridshade.operators.bloom import BloomFilter
from gridshade.operators.rows import exact_median, join_by_station, join_by_station_day
from gridshade.operators.versions import HISTORY_VERSIONS, with_normalized_codes
from gridshade.schemas import STATION_DATE_KEYS, WEATHER_MAST_DEVICE_TYPE
from gridshade.scratch import materialize
from gridshade.sources.tables import Sources

# The most recent days give a device's current state; the rest of the lookback gives its baseline.
_LATE_DAYS, _LOOKBACK_DAYS = 7, 90
_REGULARIZATION = 0.01

_REPORT_COLUMNS = ["order_id", *DEVICE_KEY, "fault_kind", "opened_on", "confirmed"]
_INCIDENT_KEYS = [*DEVICE_KEY, "opened_on"]


def score_reports(sources: Sources, scoring_start: date) -> DataFrame:
    """Train on reports opened before `scoring_start`, and score the rest from 0 to 1.

    `confirmed` is the crew's finding, null unless the report was confirmed or rejected. For scored
    reports it is passed through and does not affect the score. A report without readings is scored
    on its fault kind alone.
    """
    reports = fault_reports(sources["work_orders"])
    incidents = reports.select(_INCIDENT_KEYS).distinct()
    with_symptoms = reports.join(
        _compute_symptoms(incidents, sources), _INCIDENT_KEYS, "left"
    )
    examples = materialize(
        with_symptoms.select(*_REPORT_COLUMNS, _features().alias("features")), "reports"
    )
    is_training = F.col("opened_on") < scoring_start
    training = examples.where(is_training & all_not_null("confirmed"))
    evidence = F.col("features")[0]
    score = fit_probability(training, "confirmed", _REGULARIZATION, otherwise=evidence)
    return examples.where(~is_training).select(*_REPORT_COLUMNS, score.alias("score"))


def fault_reports(work_orders: DataFrame) -> DataFrame:
    """Return the distinct work orders with a non-null device key, opening date and fault kind."""
    status = F.col("status")
    confirmed = F.when(status == "confirmed", True).when(status == "rejected", False)
    orders = with_normalized_codes(work_orders).where(
        all_not_null(*_INCIDENT_KEYS, "fault_kind")
    )
    return orders.withColumn("confirmed", confirmed).select(_REPORT_COLUMNS).distinct()


def _compute_symptoms(incidents: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate readings over each incident's lookback window, omitting incidents with none."""
    inverters = materialize(_inverter_days(sources["inverter_day"]), "inverter-days")
    medians = exact_median(
        inverters, STATION_DATE_KEYS, "hours", "level", many_groups=True
    )
    station_medians = materialize(medians, "levels")
    irradiation = summarize_station_log(sources["station_day"]).drop("curtailed")
    stations = station_medians.join(irradiation, STATION_DATE_KEYS, "left")
    reported_keys = incidents.select(DEVICE_KEY).distinct()
    devices = materialize(
        reported_keys.join(get_device_types(sources["device"]), DEVICE_KEY, "left"),
        "reported-devices",
    )
    all_readings = inverters.unionByName(
        get_latest_equipment_readings(sources["equipment_day"]),
        allowMissingColumns=True,
    )
    # Most devices have no report, so a Bloom filter drops their readings before the join's shuffle.
    readings = (
        BloomFilter.of(devices, DEVICE_KEY)
        .sieve(all_readings)
        .join(devices, DEVICE_KEY)
    )

    is_mast = F.col("device_type_code") == WEATHER_MAST_DEVICE_TYPE
    reference = F.when(is_mast, F.col("irradiation")).otherwise(F.col("level"))
    relative_output = F.try_divide(F.coalesce("hours", "daily_total"), reference)
    age_days = F.datediff("opened_on", "report_date")
    in_reporting_window = age_days <= REPORTING_DAYS
    is_recent = age_days <= _LATE_DAYS
    symptoms = (
        join_by_station_day(readings, stations, "left")
        .join(incidents, DEVICE_KEY)
        .where(age_days.between(0, _LOOKBACK_DAYS))
        .groupBy(_INCIDENT_KEYS)
        .agg(
            F.collect_set(
                F.when(is_recent & F.col("is_up"), F.col("report_date"))
            ).alias("up_days"),
            F.median(F.when(is_recent, F.try_divide("hours", "level"))).alias(
                "against_peers"
            ),
            F.median(F.when(is_recent, relative_output)).alias("late_output"),
            F.percentile(F.when(~is_recent, relative_output), 0.75).alias(
                "usual_output"
            ),
            F.max(F.when(in_reporting_window, relative_output)).alias("peak_output"),
            F.max(F.when(in_reporting_window, F.col("temperature"))).alias("peak_heat"),
            F.median(F.when(~is_recent, F.col("temperature"))).alias("usual_heat"),
            F.min(F.when(in_reporting_window, F.col("string_share"))).alias(
                "string_share"
            ),
        )
    )
    active_days = station_medians.groupBy("station_code").agg(
        F.collect_set("report_date").alias("active_days")
    )
    return join_by_station(symptoms, active_days, ["station_code"], "left")


def _inverter_days(inverter_day: DataFrame) -> DataFrame:
    energy = F.col("inverter_actual_power")
    capacity = F.col("device_capacity")
    return HISTORY_VERSIONS.current(
        with_normalized_codes(inverter_day), together=DEVICE_KEY
    ).select(
        *HISTORY_VERSIONS.keys,
        (energy > 0).alias("is_up"),
        F.when((energy > 0) & (capacity > 0), energy / capacity).alias("hours"),
    )


def _evidence() -> dict[str, Column]:
    """Return an evidence score from 0 to 1 for each fault kind, based on the symptom columns."""

    def scale_and_clip(value: Column, zero_at: float, one_at: float) -> Column:
        return F.least(
            F.greatest((value - zero_at) / (one_at - zero_at), F.lit(0.0)), F.lit(1.0)
        )

    def count_outage_days(lookback_days: int) -> Column:
        dates = F.sequence(F.date_sub("opened_on", lookback_days), "opened_on")
        return F.array_size(
            F.array_except(F.array_intersect(dates, "active_days"), "up_days")
        )

    ratio_to_baseline = F.try_divide("late_output", "usual_output")
    underperformance = scale_and_clip(
        F.least("against_peers", ratio_to_baseline), zero_at=0.97, one_at=0.8
    )
    return {
        "outage": scale_and_clip(
            2 * count_outage_days(REPORTING_DAYS) + count_outage_days(_LATE_DAYS),
            zero_at=0,
            one_at=4,
        ),
        "low_output": underperformance,
        "fading": underperformance,
        "bad_readings": scale_and_clip(
            F.try_divide("peak_output", "usual_output"), zero_at=1.2, one_at=3
        ),
        "overheating": scale_and_clip(
            F.col("peak_heat") - F.col("usual_heat"),
            zero_at=5,
            one_at=MAX_EXCESS_TEMPERATURE,
        ),
        "string_fault": scale_and_clip(F.col("string_share"), zero_at=0.9, one_at=0.6),
    }


def _features() -> Column:
    """Build the features: the reported fault's evidence, then one-hot kind times `1 - evidence`."""
    evidence_by_kind = _evidence()
    is_kind = {kind: F.col("fault_kind") == kind for kind in evidence_by_kind}
    raw_evidence = F.coalesce(
        *(
            F.when(is_kind[kind], evidence)
            for kind, evidence in evidence_by_kind.items()
        )
    )
    evidence = F.coalesce(
        F.when(F.col("up_days").isNotNull(), raw_evidence), F.lit(0.5)
    )
    return F.array(
        evidence,
        *(
            zero_if_null(F.when(is_match, 1 - evidence))
            for is_match in is_kind.values()
        ),
    )
