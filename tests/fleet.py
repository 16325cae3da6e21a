"""Build small source tables row by row. Dates are given as a number of days before today."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridshade.functions.times import format_utc
from gridshade.queries.snapshot import SNAPSHOT_CLOCK as CLOCK
from gridshade.schemas import SOURCE_TABLES
from gridshade.sources.tables import Sources

NOW = CLOCK.now
HEADER = ",station_code,device_code,report_date,device_capacity,inverter_actual_power"


def day(ago: int) -> date:
    return CLOCK.today - timedelta(days=ago)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = (tuple(row.values()) for row in rows)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


class Fleet:
    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {name: [] for name in SOURCE_TABLES}

    def log(
        self,
        station,
        ago,
        loss=0.0,
        irradiation=4.0,
        status=1,
        name="Plant",
        loaded=NOW,
    ):
        row = (station, name, day(ago), status, loss, irradiation, loaded)
        self.rows["station_day"].append(row)

    def curtail(self, station, days_ago: Iterable[int]):
        for ago in days_ago:
            self.log(station, ago, loss=50.0)

    def register(self, station, device_code, flag, capacity=100.0, kind=201):
        self.rows["device"].append((station, device_code, kind, flag, capacity))

    def history(self, station, device_code, ago, energy, capacity=100.0, loaded=NOW):
        self.rows["inverter_day"].append(
            (station, device_code, day(ago), capacity, energy, loaded)
        )

    def reading(
        self,
        station,
        device_code,
        energy,
        capacity=100.0,
        ago=0,
        name="Plant",
        loaded=NOW,
    ):
        row = (
            day(ago),
            station,
            device_code,
            name,
            device_code,
            capacity,
            energy,
            loaded,
        )
        self.rows["inverter_today"].append(row)

    def point(
        self,
        station,
        value,
        time: datetime | str = NOW,
        sensor="W1",
        db="zone",
        loaded=NOW,
    ):
        series = station if isinstance(station, str) else f"S{station}M203PT10M"
        time_str = time if isinstance(time, str) else format_utc(time)
        self.rows["irradiance_points"].append(
            (db, series, time_str, sensor, value, loaded)
        )

    def equipment(
        self,
        station,
        device_code,
        ago,
        online=1440,
        temperature=40.0,
        currents=None,
        loaded=NOW,
    ):
        row = (
            station,
            device_code,
            day(ago),
            online,
            None,
            temperature,
            currents,
            loaded,
        )
        self.rows["equipment_day"].append(row)

    def total(self, station, device_code, ago, total, loaded=NOW):
        self.rows["equipment_day"].append(
            (station, device_code, day(ago), 1440, total, 9.0, None, loaded)
        )

    def order(
        self,
        order_id,
        station,
        device_code,
        opened_ago,
        closed_ago,
        kind="outage",
        status="confirmed",
    ):
        dates = (None if ago is None else day(ago) for ago in (opened_ago, closed_ago))
        self.rows["work_orders"].append(
            (order_id, station, device_code, kind, status, *dates)
        )

    def file(self, path, *lines, first_line_no=0):
        numbered_lines = enumerate(lines, first_line_no)
        self.rows["history_cache_lines"] += [
            (path, line_no, text) for line_no, text in numbered_lines
        ]

    def sources(self, spark: SparkSession) -> Sources:
        return Sources(
            lambda name: create_df(spark, self.rows[name], SOURCE_TABLES[name])
        )

    def write(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        for name, schema in SOURCE_TABLES.items():
            pq.write_table(
                create_arrow_table(self.rows[name], schema), folder / f"{name}.parquet"
            )
        return str(folder)
