"""Table schemas, key columns and source system codes. Schemas are never inferred.

Capacity is in kW and energy in kWh; columns named `*_power` hold energy. Dates are local and
timestamps are UTC instants. The sources have no key constraints, and almost any value may be null.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# Source system codes for the log's `check_status` and the registry's `template_machine`.
CHECK_STATUS_APPROVED = 1
BENCHMARK_FLAG = 1
NON_BENCHMARK_FLAG = 0
# The `device_type_code` of a weather mast.
WEATHER_MAST_DEVICE_TYPE = 203

# Estimates are keyed by station and the date being estimated (`as_of`).
STATION_AS_OF_KEYS = ["as_of", "station_code"]
STATION_DATE_KEYS = ["station_code", "report_date"]
# The registry and live store identify inverters by `device_full_code`; history uses `device_code`.
INVERTER_KEYS = ["station_code", "device_full_code"]
HISTORY_INVERTER_KEYS = ["station_code", "device_code"]


def table_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


STATION_DAY = table_schema(
    station_code=LONG,
    station_name=TEXT,
    report_date=DATE,
    check_status=INT,
    limit_power=DOUBLE,
    resource_value=DOUBLE,
    loaded_at=INSTANT,
)
DEVICE = table_schema(
    station_code=LONG,
    device_full_code=TEXT,
    device_type_code=INT,
    template_machine=INT,
    device_capacity=DOUBLE,
)
INVERTER_DAY = table_schema(
    station_code=LONG,
    device_code=TEXT,
    report_date=DATE,
    device_capacity=DOUBLE,
    inverter_actual_power=DOUBLE,
    loaded_at=INSTANT,
)
INVERTER_TODAY = table_schema(
    data_date=DATE,
    station_code=LONG,
    device_full_code=TEXT,
    station_name=TEXT,
    device_name=TEXT,
    device_capacity=DOUBLE,
    daily_gen=DOUBLE,
    loaded_at=INSTANT,
)
IRRADIANCE_POINTS = table_schema(
    db_name=TEXT,
    measurement=TEXT,
    point_time=TEXT,
    sensor_code=TEXT,
    qx012_max=DOUBLE,
    loaded_at=INSTANT,
)
HISTORY_CACHE_LINES = table_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)
EQUIPMENT_DAY = table_schema(
    station_code=LONG,
    device_code=TEXT,
    report_date=DATE,
    online_minutes=INT,
    daily_total=DOUBLE,
    max_temperature=DOUBLE,
    string_currents=ArrayType(DOUBLE),
    loaded_at=INSTANT,
)
WORK_ORDERS = table_schema(
    order_id=LONG,
    station_code=LONG,
    device_code=TEXT,
    fault_kind=TEXT,
    status=TEXT,
    opened_on=DATE,
    closed_on=DATE,
)

SOURCE_TABLES = {
    "station_day": STATION_DAY,
    "device": DEVICE,
    "inverter_day": INVERTER_DAY,
    "inverter_today": INVERTER_TODAY,
    "irradiance_points": IRRADIANCE_POINTS,
    "history_cache_lines": HISTORY_CACHE_LINES,
    "equipment_day": EQUIPMENT_DAY,
    "work_orders": WORK_ORDERS,
}

# Staging schemas written by the extract step. The staged registry keeps its source schema.
STATION_LOG = drop_fields(STATION_DAY, "loaded_at")
HISTORY = drop_fields(INVERTER_DAY, "loaded_at")
READINGS = table_schema(
    report_date=DATE,
    station_code=LONG,
    device_full_code=TEXT,
    station_name=TEXT,
    device_name=TEXT,
    device_capacity=DOUBLE,
    daily_gen=DOUBLE,
)
IRRADIATION = table_schema(
    db_name=TEXT, station_code=LONG, sensor_code=TEXT, local_date=DATE, max_qx012=DOUBLE
)

# Output schemas for the estimate and for the table published by the daily job.
LOSS = table_schema(
    station_code=LONG, loss_method=TEXT, report_date=DATE, limit_power=DOUBLE
)
PUBLISHED_LOSS = table_schema(
    station_code=LONG, report_date=DATE, limit_power=DOUBLE, updatetime=INSTANT
)
