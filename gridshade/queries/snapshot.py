"""Default clock and table-loading helpers shared by the queries."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from gridshade.clock import RunClock
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.plans.estimate import Estimate
from gridshade.plans.ingest import CorrectedHistory
from gridshade.schemas import HISTORY_INVERTER_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.sources.tables import Sources, read_table

SNAPSHOT_CLOCK = RunClock(datetime(2024, 1, 30, 12, tzinfo=timezone.utc))
REPLAYED_DAYS = 3


def build_estimate(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock,
    settings: Settings = DEFAULT_SETTINGS,
) -> Estimate:
    """Build an estimate directly from the tables in `data_dir`."""
    return Estimate.of(Sources.from_folder(spark, data_dir), clock, settings)


def read_current_history(
    spark: SparkSession,
    data_dir: str,
    together: Sequence[str] = HISTORY_INVERTER_KEYS,
    in_runs: bool = False,
    of_days: Column | str = "true",
) -> DataFrame:
    """Read the history in `data_dir`, keeping the current reading per inverter and day.

    If a `corrected_history` table (maintained by `CorrectedHistory`) exists, it is read directly.
    Otherwise the history is deduplicated in one full shuffle, partitioned by `together`.
    Callers that also accept the `pack_by_period` format can set `in_runs`, which makes
    deduplication much cheaper. `of_days` is a filter on `report_date`.
    """
    corrected_table = CorrectedHistory(spark, f"{data_dir}/corrected_history").table
    if corrected_table.existing():
        return corrected_table.read().where(of_days)
    inverter_day = read_table(spark, data_dir, "inverter_day").where(of_days)
    if in_runs:
        return HISTORY_VERSIONS.current_in_runs(inverter_day)
    return HISTORY_VERSIONS.current(inverter_day, together)
