"""Tests for streaming jobs across micro-batches. Each step restarts the job from its checkpoint."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridshade.clock import RunClock
from gridshade.plans.estimate import Estimate
from gridshade.sources.partitioned import PartitionedTable
from gridshade.sources.tables import read_table
from gridshade.streaming.benchmark_performance import BenchmarkPerformanceStream
from gridshade.streaming.daily_files import DailyFileStream
from gridshade.streaming.feeds import (
    DayEndedError,
    Feed,
    split_by_arrival_time,
    run_available_now,
    run_at_interval,
    replay,
)
from gridshade.streaming.irradiation import IrradiationStream
from gridshade.streaming.live_loss import LiveLossStream
from gridshade.streaming.sensor_sessions import SensorSessionStream
from gridshade.streaming.station_energy import StationEnergyStream
from gridshade.streaming.tiers import TierStream
from tests.compare import assert_same_rows, run_reference_query
from tests.fleet import CLOCK, HEADER, NOW, Fleet, day, collect_sorted_rows


def from_now(**offset):
    return NOW + timedelta(**offset)


class FeedSimulator(Fleet):
    """Test fleet that writes its pending rows to the streaming feeds at each step."""

    def __init__(self, spark, folder):
        super().__init__()
        self.spark = spark
        self.feeds = {name: Feed(spark, str(folder / name), name) for name in self.rows}

    def step(self, job, *tables):
        for name in tables:
            self.feeds[name].deliver(self.sources(self.spark)[name])
            self.rows[name] = []
        run_available_now(job.writer(*(self.feeds[name].stream() for name in tables)))


@pytest.fixture
def arrivals(spark, tmp_path):
    return FeedSimulator(spark, tmp_path / "feeds")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_late_points_are_retained_after_future_dated_point(spark, arrivals, folder):
    job = IrradiationStream(spark, folder)
    arrivals.point(1, 10, from_now(days=300))
    arrivals.point(1, 3000, NOW)
    arrivals.step(job, "irradiance_points")
    arrivals.point(1, 3500, from_now(hours=-1))
    arrivals.step(job, "irradiance_points")
    assert collect_sorted_rows(
        job.result.read(), "local_date", "max_qx012", "last_point_utc"
    ) == [
        (day(0), 3500, NOW),
        (day(-300), 10, from_now(days=300)),
    ]


def collect_sessions(job):
    return collect_sorted_rows(job.sessions.read().drop("db_name", "sensor_code"))


def test_late_point_merges_sessions_and_output_includes_open_sessions(
    spark, arrivals, folder
):
    job = SensorSessionStream(spark, folder)
    for time in (NOW, NOW, from_now(minutes=20)):
        arrivals.point(1, 5, time, loaded=time)
    latest_time = from_now(hours=48, minutes=10)
    arrivals.point(1, 5, latest_time, loaded=latest_time)
    arrivals.step(job, "irradiance_points")
    assert len(collect_sessions(job)) == 3

    arrivals.point(1, 5, from_now(minutes=10), loaded=latest_time)
    arrivals.point(1, 5, from_now(minutes=-10), loaded=latest_time)
    arrivals.point(1, 5, from_now(days=30), loaded=latest_time)
    arrivals.step(job, "irradiance_points")
    assert collect_sessions(job) == [
        (1, NOW, from_now(minutes=20), 3),
        (1, latest_time, latest_time, 1),
    ]


def test_delayed_export_produces_session_spanning_midnight(spark, arrivals, folder):
    job = SensorSessionStream(spark, folder)
    latest_time = from_now(days=30)
    arrivals.point(1, 5, latest_time, loaded=latest_time)
    arrivals.step(job, "irradiance_points")
    around_midnight = [from_now(hours=4, minutes=-5), from_now(hours=4, minutes=5)]
    for time in around_midnight:
        arrivals.point(2, 5, time, loaded=time)
    arrivals.step(job, "irradiance_points")
    assert collect_sessions(job) == [
        (1, latest_time, latest_time, 1),
        (2, *around_midnight, 2),
    ]


def test_sessionization_handles_out_of_order_duplicate_and_failed_batches(
    spark, messy_dir, arrivals, folder, monkeypatch
):
    def simulate_failure(*_args):
        raise InterruptedError

    job = SensorSessionStream(spark, folder)
    feed = arrivals.feeds["irradiance_points"]
    early_batch, late_batch = split_by_arrival_time(
        read_table(spark, messy_dir, "irradiance_points"), 2
    )
    replay([late_batch], feed.deliver, job.writer(feed.stream()))
    monkeypatch.setattr(job.sessions, "replace", simulate_failure)
    with pytest.raises(StreamingQueryException):
        replay([early_batch], feed.deliver, job.writer(feed.stream()))
    job = SensorSessionStream(spark, folder)
    replay([late_batch], feed.deliver, job.writer(feed.stream()))
    assert_same_rows(
        job.sessions.read(), run_reference_query("stream_sensor_sessions", messy_dir)
    )


def test_correction_reads_and_writes_only_affected_bucket(spark, arrivals, folder):
    job = StationEnergyStream(spark, folder, buckets=8)
    for station in range(40):
        arrivals.history(station, "A", 1, 100)
    arrivals.step(job, "inverter_day")
    arrivals.history(7, "A", 1, 55, loaded=from_now(days=1))
    (affected_bucket,) = job.result.partitions_of(
        arrivals.sources(spark)["inverter_day"]
    )
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(folder).glob("*/bucket=*/*.parquet")
        if path.parent.name != f"bucket={affected_bucket}"
    }
    assert len(unaffected_files) == 2 * 7
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    arrivals.step(StationEnergyStream(spark, folder, buckets=3), "inverter_day")
    for path, content in unaffected_files.items():
        assert path.read_bytes() == b"unreadable"
        path.write_bytes(content)
    expected = [(station, 55 if station == 7 else 100) for station in range(40)]
    assert collect_sorted_rows(job.result.read(), "station_code", "energy") == expected


def test_single_day_job_stops_with_error_at_midnight(spark, arrivals, folder):
    clock = RunClock(from_now(hours=4, seconds=-1))
    writer = TierStream(spark, folder, clock).writer(
        arrivals.feeds["station_day"].stream()
    )
    with pytest.raises(DayEndedError, match=str(day(0))):
        run_at_interval(writer, 1, clock)
    assert not spark.streams.active


def test_upserts_corrections_and_ignores_stale_updates(spark, arrivals, folder):
    job = StationEnergyStream(spark, folder, compact_every=2)
    arrivals.history(1, "A", 50, 900)
    arrivals.history(1, "B", 50, 100)
    arrivals.history(2, "A", 50, 70)
    arrivals.step(job, "inverter_day")
    arrivals.history(1, "A", 50, 0, loaded=from_now(days=40))
    arrivals.history(1, "B", 50, 555, loaded=from_now(days=-1))
    arrivals.step(job, "inverter_day")
    assert collect_sorted_rows(job.result.read()) == [
        (1, day(50), 2, 1, 100),
        (2, day(50), 1, 1, 70),
    ]
    assert job.journal.read().count() == 3


def test_batch_retry_after_journal_write_is_idempotent(
    spark, arrivals, folder, monkeypatch
):
    def simulate_failure(*_args):
        raise InterruptedError

    arrivals.history(1, "A", 1, 900)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "rewrite", simulate_failure)
        arrivals.step(StationEnergyStream(spark, folder), "inverter_day")
    job = StationEnergyStream(spark, folder)
    arrivals.step(job, "inverter_day")
    assert collect_sorted_rows(job.result.read()) == [(1, day(1), 1, 1, 900)]


def test_withdrawn_report_removes_station(spark, arrivals, folder):
    job = TierStream(spark, folder, CLOCK)
    arrivals.log(1, 3, loss=20)
    arrivals.step(job, "station_day")
    assert collect_sorted_rows(job.result.read()) == [(1, day(0), 1, "light")]
    arrivals.log(1, 3, loss=20, status=2, loaded=from_now(hours=1))
    arrivals.step(job, "station_day")
    assert job.result.read().isEmpty()


def test_tiers_include_previously_ingested_records_after_date_rollover(
    spark, arrivals, folder
):
    arrivals.curtail(1, [61, 30, 29, 0, 0])
    arrivals.curtail(2, [61])
    arrivals.step(TierStream(spark, folder, CLOCK.earlier(days=1)), "station_day")
    job = TierStream(spark, folder, CLOCK)
    arrivals.step(job, "station_day")
    counts = collect_sorted_rows(
        job.result.read(), "station_code", "report_date", "curtailed_days"
    )
    assert counts == [(1, day(1), 3), (1, day(0), 3), (2, day(1), 1)]


def test_tiers_are_independent_of_arrival_order(spark, messy_dir, arrivals, folder):
    job = TierStream(spark, folder, CLOCK)
    feed = arrivals.feeds["station_day"]
    batches = split_by_arrival_time(read_table(spark, messy_dir, "station_day"), 3)
    replay([*reversed(batches), batches[1]], feed.deliver, job.writer(feed.stream()))
    expected = run_reference_query("stream_curtailment_tiers", messy_dir)
    assert_same_rows(job.result.read().drop("report_date"), expected)


def test_loss_is_removed_when_inverter_output_exceeds_benchmark(
    spark, arrivals, folder
):
    static_fleet = Fleet()
    for station in (1, 2):
        static_fleet.curtail(station, [9])
        static_fleet.log(station, 1)
        for code, benchmark_flag, today_energy in [("B", 1, 500), ("N", 0, 300)]:
            static_fleet.register(station, code, benchmark_flag)
            static_fleet.history(station, code, 1, 400)
            arrivals.reading(station, code, today_energy)
    job = LiveLossStream(spark, folder, Estimate.of(static_fleet.sources(spark), CLOCK))
    arrivals.step(job, "inverter_today")
    assert collect_sorted_rows(job.result.read(), "station_code", "limit_power") == [
        (1, 200),
        (2, 200),
    ]
    arrivals.reading(1, "N", 510, loaded=from_now(minutes=5))
    arrivals.step(job, "inverter_today")
    assert collect_sorted_rows(job.result.read(), "station_code", "limit_power") == [
        (2, 200)
    ]


def test_benchmark_performance_joins_streams_in_either_arrival_order(
    spark, arrivals, folder
):
    arrivals.register(1, "B", 1)
    arrivals.register(2, "B", 1)
    job = BenchmarkPerformanceStream(spark, folder, arrivals.sources(spark)["device"])
    arrivals.reading(1, "B", 320)
    arrivals.point(2, 4000)
    arrivals.step(job, "inverter_today", "irradiance_points")
    assert job.result.read().isEmpty()
    arrivals.reading(2, "B", 320)
    arrivals.point(1, 4000)
    arrivals.step(job, "inverter_today", "irradiance_points")
    assert collect_sorted_rows(job.result.read()) == [
        (1, day(0), 3.2, 4, 0.8),
        (2, day(0), 3.2, 4, 0.8),
    ]


def test_daily_files_are_ingested_exactly_once_across_batch_retries(
    spark, tmp_path, folder, monkeypatch
):
    def simulate_failure(_batch_id):
        raise InterruptedError

    # The last line is deliberately truncated so that it gets quarantined.
    content = "\n".join([HEADER, "0,1,A,2024-01-20,1,2", "0,1,A,2024-01-20,1,2", "0,1"])
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    (input_dir / "inverter_d_20240120.csv").write_text(content)
    failing_job = DailyFileStream(spark, folder)
    monkeypatch.setattr(failing_job.quarantine, "folder_of", simulate_failure)
    with pytest.raises(StreamingQueryException):
        run_available_now(failing_job.writer(str(input_dir)))

    (input_dir / "inverter_d_20240121.csv").write_text(content)
    (input_dir / "inverter_d_20240122.csv.tmp").write_text(content)
    job = DailyFileStream(spark, folder)
    for _ in range(2):
        run_available_now(job.writer(str(input_dir)))
    file_names = [("inverter_d_20240120.csv",), ("inverter_d_20240121.csv",)]
    assert collect_sorted_rows(job.history.read(), "file_path") == sorted(
        file_names * 2
    )
    assert collect_sorted_rows(job.quarantine.read(), "file_path") == file_names
