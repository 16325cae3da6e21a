import math
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from gridshade.functions import times
from gridshade.operators import weather
from gridshade.plans.ingest import export_points, ingest_weather_points
from gridshade.schemas import TEXT, table_schema
from gridshade.sources.tables import read_table
from tests.fleet import CLOCK, NOW, Fleet, create_df, collect_sorted_rows


def test_daily_irradiation_covers_local_midnight_through_run_time(spark):
    fleet = Fleet()
    fleet.point(1, 5200, "2024-01-29T15:50:00Z")
    fleet.point(1, 0, "2024-01-29T16:00:00Z")
    fleet.point(2, 4000, NOW)
    fleet.point(2, 4100, NOW + timedelta(seconds=1))
    fleet.point(2, 4000, NOW, db="mirror")
    fleet.point(2, 9999, NOW, db="_internal")
    assert collect_sorted_rows(
        weather.daily_irradiation(fleet.sources(spark)["irradiance_points"], CLOCK)
    ) == [
        ("mirror", 2, "W1", CLOCK.today, 4000),
        ("zone", 1, "W1", CLOCK.today, 0),
        ("zone", 2, "W1", CLOCK.today, 4000),
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    fleet = Fleet()
    fleet.point("STEST7M203PT10M", 1, "never")
    fleet.point(7, 2, "2024-01-30T03:00:00.25Z")
    fleet.point(7, 3, sensor=None)
    fleet.point(7, math.inf)
    fleet.point("S7M201PT10M", 5, "never")
    rejected = weather.rejected_points(fleet.sources(spark)["irradiance_points"])
    assert collect_sorted_rows(rejected, "qx012_max", "reason") == [
        (1, "bad_name"),
        (2, "bad_time"),
        (3, "no_sensor"),
        (math.inf, "no_value"),
    ]


def test_ingest_row_counts_reconcile_after_rerun(spark, messy_dir, tmp_path):
    points = read_table(spark, messy_dir, "irradiance_points")
    export_dir = str(tmp_path / "exports")
    output_dir = str(tmp_path / "weather")
    export_points(points, export_dir)
    for _ in range(2):
        table = ingest_weather_points(spark, export_dir, output_dir)
    counts = [
        table.read().count(),
        spark.read.parquet(f"{output_dir}/quarantine").count(),
        points.where(~weather.is_weather_series()).count(),
    ]
    assert all(counts) and sum(counts) == points.count()


TIME_PARTS = st.tuples(
    st.integers(1900, 2100),
    *(st.integers(0, max_value) for max_value in (13, 32, 24, 60, 61)),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(TIME_PARTS, min_size=40, max_size=80))
def test_timestamp_parsing_matches_python_datetime(spark, all_parts):
    expected = {}
    for parts in all_parts:
        text = "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(*parts)
        try:
            local_time = datetime(*parts) + timedelta(hours=8)
            expected[text] = (
                datetime(*parts, tzinfo=timezone.utc),
                local_time,
                local_time.date(),
            )
        except ValueError:
            expected[text] = (None, None, None)

    utc_timestamp = times.parse_utc("text")
    parsed = create_df(
        spark, [(text,) for text in expected], table_schema(text=TEXT)
    ).select(
        "text",
        utc_timestamp,
        times.local_time(utc_timestamp, 8),
        times.local_date(utc_timestamp, 8),
    )
    assert {
        text: tuple(values) for text, *values in collect_sorted_rows(parsed)
    } == expected
