"""Read and validate daily inverter history CSV files, whose columns vary between files.

Spark's CSV reader matches columns by position and applies one schema to all files. This module
reads files as text instead and joins each line to its file's header. Input is either a folder,
where large files are split across tasks like any text file, or an archive: a table of `file_path`,
`line_no` and `line_text` in which line 0 is the header.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.csv_fields import field_text, split_fields
from gridshade.functions.times import parse_date
from gridshade.functions.values import (
    all_not_null,
    finite_or_null,
    is_full_match,
    parse_as,
)
from gridshade.operators.rows import explode_copies, with_computed_once
from gridshade.schemas import HISTORY, TEXT, table_schema
from gridshade.scratch import materialize
from gridshade.session import preferring
from gridshade.sources.storage import Storage

# Daily files are named <FILE_PREFIX><YYYYMMDD>.csv.
FILE_PREFIX = "inverter_d_"

VALID_LINES = table_schema(
    file_path=TEXT, **{field.name: field.dataType for field in HISTORY}
)
INVALID_LINES = table_schema(file_path=TEXT, line_text=TEXT, reason=TEXT)

_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LINES_PER_PART = 1_000_000
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def parse_file_date(path: Column | str) -> Column:
    """Parse the date from a daily file's name; return null for any other file."""
    name = F.substring_index(path, "/", -1)
    pattern = FILE_PREFIX + r"([0-9]{4})([0-9]{2})([0-9]{2})\.csv"
    return F.when(
        is_full_match(name, pattern),
        parse_date(F.regexp_replace(name, pattern, "$1-$2-$3")),
    )


def count_files_per_day(files: DataFrame) -> DataFrame:
    """Count distinct `file_path` values per `cache_date`, which is null for non-daily files."""
    return (
        files.select("file_path")
        .distinct()
        .groupBy(parse_file_date("file_path").alias("cache_date"))
        .agg(F.count("*").alias("file_count"))
    )


def list_stored_days(files: DataFrame) -> list[date]:
    """Return the sorted dates that have a daily file in the `file_path` column."""
    return sorted(
        row.cache_date for row in count_files_per_day(files).collect() if row.cache_date
    )


def get_day_fingerprints(listing: DataFrame) -> dict[date, str]:
    """Map each date in a folder listing to a fingerprint of its file metadata.

    The fingerprint changes when a file is added or removed, or its size or modification time
    changes. No files are opened.
    """
    file_hash = F.xxhash64("file_path", "length", "modified_at")
    fingerprint = F.concat_ws(
        "-", F.count("*"), F.sum("length"), F.hex(F.bit_xor(file_hash))
    )
    by_day = (
        listing.groupBy(parse_file_date("file_path").alias("day"))
        .agg(fingerprint)
        .dropna()
    )
    return dict(sorted(map(tuple, by_day.collect())))


def build_cache_plan(files: DataFrame, clock: RunClock) -> DataFrame:
    """Assign a cache action (expire, keep or fetch) to each cached or required date."""
    required_dates = files.sparkSession.range(
        len(clock.history_days), numPartitions=1
    ).select(
        F.date_add(F.lit(clock.window_start), F.col("id").cast("int")).alias(
            "cache_date"
        )
    )
    action = (
        F.when(F.col("cache_date") < clock.window_start, "expire")
        .when(F.col("file_count") > 0, "keep")
        .otherwise("fetch")
    )
    return (
        count_files_per_day(files)
        .join(required_dates, "cache_date", "full")
        .where(all_not_null("cache_date"))
        .select("cache_date", action.alias("cache_action"), "file_count")
        .fillna(0)
    )


def validate_archive(archive: DataFrame) -> DataFrame:
    """Parse and validate each non-empty data line of the archived daily files against its header.

    Returns `file_path`, the `cache_date` from the file name and the history columns. `reason` and
    `line_text` are populated only for invalid lines.
    """
    is_header = F.col("line_no") == 0
    headers = archive.where(is_header).select(
        "file_path", F.col("line_text").alias("header")
    )
    lines = archive.where(~is_header).join(_parse_headers(headers), "file_path", "left")
    day = F.when(F.col("width").isNull(), parse_file_date("file_path")).otherwise(
        F.col("cache_date")
    )
    return _validate_lines(lines.withColumn("cache_date", day))


def validate_folder(
    spark: SparkSession, folder: str, days: list[date] | None = None
) -> DataFrame:
    """Like `validate_archive`, for files under `folder`. Files outside `days` are not opened."""
    lines = _read_files_recursively(spark, folder, "text")
    if days is not None:
        date_str = F.substring(
            F.substring_index("_metadata.file_path", FILE_PREFIX, -1), 1, 8
        )
        lines = lines.where(date_str.isin([f"{day:%Y%m%d}" for day in days]))
    return validate_scanned_lines(add_file_metadata(lines), folder)


def add_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the file URI and a first-block flag to each line of a batch or streaming text scan."""
    return lines.select(
        F.col("_metadata.file_path").alias("location"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.col("value").alias("line_text"),
    )


def validate_scanned_lines(scanned_lines: DataFrame, folder: str) -> DataFrame:
    """Like `validate_archive`, for lines taken directly from a scan of whole files in `folder`."""
    # A single task reads each file's first block, so IDs increase in line order.
    headers = (
        scanned_lines.where("in_first_block")
        .withColumn("line_id", F.monotonically_increasing_id())
        .groupBy("location")
        .agg(F.min_by("line_text", "line_id").alias("header"))
        .withColumn(
            "file_path", _relative_path(scanned_lines.sparkSession, folder, "location")
        )
    )
    lines = scanned_lines.drop("in_first_block").join(
        _parse_headers(headers), "location"
    )
    # Drop only one copy of the header; any other identical lines are treated as data.
    matches_header = F.col("line_text") == F.col("header")
    copies = (F.count("*") - 1).alias("copies")
    duplicates = (
        lines.where(matches_header)
        .groupBy(lines.columns)
        .agg(copies)
        .where("copies > 0")
    )
    return _validate_lines(
        lines.where(~matches_header).union(explode_copies(duplicates))
    )


def get_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that match their header and the declared types, as history rows."""
    return validated_lines.where(F.col("reason").isNull()).select(
        "cache_date", *VALID_LINES.names
    )


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated_lines.where(F.col("reason").isNotNull()).select(
        INVALID_LINES.names
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty files recursively: relative `file_path`, `path`, `length`, `modified_at`."""
    listing = _read_files_recursively(spark, folder, "binaryFile")
    file_path = _relative_path(spark, folder, "_metadata.file_path").alias("file_path")
    modified_at = F.col("modificationTime").alias("modified_at")
    return listing.select(file_path, "path", "length", modified_at)


def unpack_archive(
    archive: DataFrame, folder: str, lines_per_part: int = _LINES_PER_PART
) -> None:
    """Write an archive as CSV files under `folder`, keeping any existing files.

    Each file becomes a partition folder, `file_path=<its path>`, whose part files each start with
    the header. This splits large files across tasks and prevents path traversal outside `folder`.
    """
    chunked_lines = archive.withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    header_text = archive.where(F.col("line_no") == 0).select("file_path", "line_text")
    headers = (
        chunked_lines.select("file_path", "part")
        .distinct()
        .join(header_text, "file_path", "left")
        .withColumns(
            {"line_no": F.lit(0), "line_text": F.coalesce("line_text", F.lit(""))}
        )
    )
    (
        headers.unionByName(chunked_lines.where(F.col("line_no") != 0))
        .repartition("file_path", "part")
        .sortWithinPartitions("file_path", "part", F.col("line_no") != 0, "line_no")
        .select("file_path", "part", "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_path", "part")
        .text(folder)
    )


def _read_files_recursively(
    spark: SparkSession, folder: str, file_format: str
) -> DataFrame:
    """Read all files under `folder` with limited listing parallelism.

    By default Spark launches one task per subfolder, which costs more than the listing itself.
    """
    with preferring(
        spark, _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
    ):
        return (
            spark.read.format(file_format)
            .option("recursiveFileLookup", True)
            .load(folder)
        )


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Add the file date, field count (`width`) and index of each known column to every header.

    The result is materialized so that it can be broadcast when small, avoiding a shuffle of the
    data lines.
    """
    column_names = F.transform(split_fields(F.nullif("header", F.lit(""))), field_text)
    layouts = headers.withColumn("names", column_names).select(
        *headers.columns,
        parse_file_date("file_path").alias("cache_date"),
        F.array_size("names").alias("width"),
        *(
            (F.array_position("names", name) - 1).cast("int").alias(f"{name}_place")
            for name in HISTORY.names
        ),
    )
    return materialize(layouts, "layouts")


def _validate_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.where(all_not_null("cache_date") & (F.col("line_text") != ""))
    tokenized = with_computed_once(data_lines, fields=split_fields("line_text"))
    raw_fields = with_computed_once(
        tokenized,
        **{
            f"{name}_text": field_text(F.get("fields", f"{name}_place"))
            for name in HISTORY.names
        },
    )
    parsed = with_computed_once(
        raw_fields,
        station_code=_parse_station_code("station_code_text"),
        device_code=F.col("device_code_text"),
        report_date=parse_date("report_date_text"),
        device_capacity=finite_or_null(
            parse_as("device_capacity_text", _DECIMAL, "double")
        ),
        inverter_actual_power=finite_or_null(
            parse_as("inverter_actual_power_text", _DECIMAL, "double")
        ),
    )
    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.array_size("fields") != F.col("width"), "field_count")
    )
    for name in HISTORY.names:
        parse_failed = F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        reason = reason.when(parse_failed, f"bad_{name}")
    invalid_line_text = F.when(all_not_null("reason"), F.col("line_text")).alias(
        "line_text"
    )
    return parsed.withColumn("reason", reason).select(
        "file_path", "cache_date", *HISTORY.names, "reason", invalid_line_text
    )


def _parse_station_code(column: str) -> Column:
    """Parse an integer station code, allowing the `.0` suffix left by float formatting."""
    integer_part = F.substring_index(column, ".", 1)
    return F.when(
        is_full_match(column, r"[+-]?[0-9]+(?:\.0)?"), integer_part.try_cast("bigint")
    )


def _relative_path(spark: SparkSession, folder: str, uri_column: str) -> Column:
    """Return a file URI's path relative to `folder`, or the original path for an unpacked part."""
    depth = Storage(spark, folder).depth(folder)
    root_pattern = rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/"
    relative_path = _percent_decode(F.regexp_replace(uri_column, root_pattern, ""))
    partition_value = F.regexp_extract(relative_path, r"\Afile_path=([^/]+)/", 1)
    return F.when(partition_value != "", _percent_decode(partition_value)).otherwise(
        relative_path
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
