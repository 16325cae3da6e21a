"""Raw source tables, loaded by name with their declared schemas."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridshade.clock import RunClock
from gridshade.operators import scope
from gridshade.schemas import SOURCE_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the source table at `<folder>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{folder}/{name}.parquet")


class Sources:
    """The source tables of one fleet, each loaded lazily on first access.

    Subclasses can override the filtered reads to push predicates down to their data store.
    """

    # Maximum number of concurrent history fetches.
    fetches_at_once = 3

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> "Sources":
        """Create sources from the Parquet tables in `folder`."""
        return Sources(lambda name: read_table(spark, folder, name))

    @staticmethod
    def from_frames(**dfs: DataFrame) -> "Sources":
        """Create sources from DataFrames the caller has loaded from any catalog or connector."""

        def open_table(name: str) -> DataFrame:
            if name not in dfs:
                raise LookupError(f"no source was given for the table {name}")
            return dfs[name]

        return Sources(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def transformed(self, **transforms: Callable[[DataFrame], DataFrame]) -> "Sources":
        """Return new sources with each transform applied to the table of the same name."""
        return Sources(
            lambda name: (
                transforms[name](self[name]) if name in transforms else self[name]
            )
        )

    def curtailed_stations(self, clock: RunClock) -> DataFrame:
        """Return the stations that reported curtailment in the clock's window."""
        return scope.curtailed_stations(self["station_day"], clock)

    def of_curtailed_stations(
        self, name: str, clock: RunClock, stations_df: DataFrame
    ) -> DataFrame:
        """Filter a table to the given stations. Rows dated outside the window may be omitted."""
        return scope.filter_to_stations(self[name], stations_df)

    def history_of_days(self, days: list[date]) -> DataFrame:
        """Return the inverter history for `days`."""
        return scope.history_of_days(self["inverter_day"], days)
