"""Test daily CSV file ingestion. All malformed lines are synthetic."""

from datetime import date

import pytest

from gridshade.plans.ingest import ingest_daily_files
from gridshade.sources import daily_files
from gridshade.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.fleet import HEADER, Fleet, collect_sorted_rows

JAN_20 = date(2024, 1, 20)


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    expected_reasons = {
        "0,1,A": "field_count",
        "0,1,A,2024-01-20,1,2,": "field_count",
        " ": "field_count",
        '0,1,"A,2024-01-20,1,2': "bad_quoting",
        '0,1,"A"B,2024-01-20,1,2': "bad_quoting",
        "0,1.5,A,2024-01-20,1,2": "bad_station_code",
        "0,9223372036854775808,A,2024-01-20,1,2": "bad_station_code",
        HEADER: "bad_station_code",
        "0,1,A,2024-02-30,1,2": "bad_report_date",
        "0,1,A,2024-01-20,NaN,2": "bad_device_capacity",
        "0,1,A,2024-01-20,1,1e999": "bad_inverter_actual_power",
    }
    fleet = Fleet()
    fleet.file("inverter_d_20240120.csv", HEADER, "", *expected_reasons)
    fleet.file("inverter_d_20240121.csv", "stray", first_line_no=1)
    validated_df = daily_files.validate_archive(
        fleet.sources(spark)["history_cache_lines"]
    )
    quarantine_path = str(tmp_path / "quarantine")
    assert ingest_daily_files(validated_df, str(tmp_path)).isEmpty()
    actual_reasons = dict(
        collect_sorted_rows(spark.read.parquet(quarantine_path), "line_text", "reason")
    )
    assert actual_reasons == expected_reasons | {"stray": "no_header"}


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    folder = tmp_path / "a cache+50%"
    (folder / "east side").mkdir(parents=True)
    (folder / "inverter_d_20240120.csv").write_bytes(
        f'{HEADER}\r\n0,7.0,"say ""A"", twice",2024-01-20,.5,1e2\r\n'.encode()
    )
    long_remark = '"' + 'checked, ""ok""; ' * 20_000 + '"'
    (folder / "east side" / "inverter_d_20240120.csv").write_text(
        f'inverter_actual_power,remark,"station_code",device_code\n-3,{long_remark},8, B \n,,,""'
    )
    (folder / "inverter_d_20240121.csv.tmp").write_text(
        f"{HEADER}\n0,9,C,2024-01-21,1,1\n"
    )
    assert collect_sorted_rows(
        daily_files.get_valid_lines(daily_files.validate_folder(spark, str(folder)))
    ) == [
        (JAN_20, "east side/inverter_d_20240120.csv", None, None, None, None, None),
        (JAN_20, "east side/inverter_d_20240120.csv", 8, " B ", None, None, -3),
        (JAN_20, "inverter_d_20240120.csv", 7, 'say "A", twice', JAN_20, 0.5, 100),
    ]


def test_header_applies_to_all_partitions_of_split_file(spark, tmp_path, configure):
    lines = [f"{i},{i},A,2024-01-20,1,2" for i in range(3000)]
    (tmp_path / "inverter_d_20240120.csv").write_text(
        "\n".join([HEADER, *lines, HEADER])
    )
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    validated_df = daily_files.validate_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        daily_files.get_valid_lines(validated_df), "station_code"
    ) == [(i,) for i in range(3000)]
    assert collect_sorted_rows(
        daily_files.get_invalid_lines(validated_df), "line_text"
    ) == [(HEADER,)]


@pytest.mark.parametrize("lines_per_part", [40, 1_000_000])
def test_unpacked_files_match_source_archive(
    spark, messy_dir, tmp_path, lines_per_part
):
    archive_df = read_table(spark, messy_dir, "history_cache_lines")
    folder = tmp_path / "cache"
    daily_files.unpack_archive(archive_df, str(folder), lines_per_part)
    assert list(tmp_path.iterdir()) == [folder]
    assert_same_rows(
        daily_files.validate_folder(spark, str(folder)),
        daily_files.validate_archive(archive_df),
    )
