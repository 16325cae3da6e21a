"""Queries for equipment faults and their maintenance work orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridshade.analytics import auxiliary_faults, maintenance
from gridshade.clock import RunClock
from gridshade.queries.snapshot import SNAPSHOT_CLOCK
from gridshade.sources.tables import Sources

REVIEWED_DAYS = 91


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy lost in each inverter outage, with the follow-up work order, if any."""
    sources = Sources.from_folder(spark, data_dir)
    return maintenance.estimate_outage_losses(
        sources["inverter_day"], sources["work_orders"]
    )


def auxiliary_equipment_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of outage, overheating or weak PV strings in non-inverter equipment."""
    sources = Sources.from_folder(spark, data_dir)
    return auxiliary_faults.find_fault_periods(
        sources["equipment_day"], sources["work_orders"]
    )


def equipment_reliability(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    days: int = REVIEWED_DAYS,
) -> DataFrame:
    """Compute failure frequency and repair time per equipment type over the last `days` days."""
    sources = Sources.from_folder(spark, data_dir)
    period = (clock.today - timedelta(days=days - 1), clock.today)
    return maintenance.compute_reliability_metrics(
        sources["device"], sources["work_orders"], *period
    )
