"""CSV snapshots that round-trip arbitrary text losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files can't be split across tasks, so limit their size.
_ROWS_PER_FILE = 1_000_000

# Spark reads a quoted empty field as null unless `nullValue` is set to another string.
_UNUSED_NULL_MARKER = "\ufdd0null"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite the snapshot at `path`. The header is written even if `df` is empty."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot, failing on a header or a value that doesn't match `schema`."""
    read_opts = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": _UNUSED_NULL_MARKER,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **read_opts, multiLine=True)
        .csv(path)
    )
