"""Incrementally update daily energy per station from a stream of readings and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.functions.values import sum_positive
from gridshade.operators.versions import HISTORY_VERSIONS, VersionSpec
from gridshade.schemas import (
    DATE,
    DOUBLE,
    INVERTER_DAY,
    LONG,
    STATION_DATE_KEYS,
    table_schema,
    drop_fields,
)
from gridshade.streaming.station_view import StationDayView

_ENERGY_VERSIONS = VersionSpec(
    HISTORY_VERSIONS.keys, ("loaded_at", "inverter_actual_power")
)


class StationEnergyStream(StationDayView):
    """Counts and sums the latest reading of each inverter, per station and day."""

    journal_schema = drop_fields(INVERTER_DAY, "device_capacity")
    result_schema = table_schema(
        station_code=LONG,
        report_date=DATE,
        inverters=LONG,
        producing=LONG,
        energy=DOUBLE,
    )

    def writer(self, inverter_day: DataFrame) -> DataStreamWriter:
        """Build the stream writer for inverter history rows."""
        return self._writer(_ENERGY_VERSIONS.keyed(inverter_day))

    def current(self, entries: DataFrame) -> DataFrame:
        return _ENERGY_VERSIONS.current(entries)

    def summarize(self, current_df: DataFrame) -> DataFrame:
        return current_df.groupBy(STATION_DATE_KEYS).agg(
            F.count("*").alias("inverters"),
            F.count_if(F.col("inverter_actual_power") > 0).alias("producing"),
            sum_positive("inverter_actual_power").alias("energy"),
        )
