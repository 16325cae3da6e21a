"""Run the streaming jobs by replaying stored tables in batches, restarting after each batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.clock import RunClock
from gridshade.concurrency import run_concurrently
from gridshade.functions.values import sum_positive
from gridshade.queries.snapshot import SNAPSHOT_CLOCK, build_estimate
from gridshade.scratch import new_scratch_path
from gridshade.sources.daily_files import unpack_archive
from gridshade.sources.tables import read_table
from gridshade.streaming.benchmark_performance import BenchmarkPerformanceStream
from gridshade.streaming.daily_files import DailyFileStream
from gridshade.streaming.feeds import (
    Feed,
    split_by_arrival_time,
    run_available_now,
    replay,
)
from gridshade.streaming.irradiation import IrradiationStream
from gridshade.streaming.live_loss import LiveLossStream
from gridshade.streaming.sensor_sessions import SensorSessionStream
from gridshade.streaming.station_energy import StationEnergyStream
from gridshade.streaming.tiers import TierStream

BATCHES = 3


def stream_daily_irradiation(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay all points and return each sensor's irradiation and latest point per local day."""
    job = IrradiationStream(spark, new_scratch_path(spark, "irradiation"))
    _replay_table(spark, data_dir, "irradiance_points", job.writer, batches)
    return job.result.read()


def stream_sensor_sessions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay all points and return each sensor's open and closed reporting sessions."""
    job = SensorSessionStream(spark, new_scratch_path(spark, "sessions"))
    _replay_table(spark, data_dir, "irradiance_points", job.writer, batches)
    return job.sessions.read()


def stream_daily_files(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay daily files into a watched folder; return good/bad row counts and energy per file."""
    job = DailyFileStream(spark, new_scratch_path(spark, "daily-files"))
    input_dir = new_scratch_path(spark, "watched")
    lines = read_table(spark, data_dir, "history_cache_lines")
    # Hash on the path so that all lines of a file arrive in the same batch.
    batch_index = F.pmod(F.xxhash64("file_path"), F.lit(batches))
    input_batches = [lines.where(batch_index == i) for i in range(batches)]
    replay(
        input_batches, partial(unpack_archive, folder=input_dir), job.writer(input_dir)
    )

    is_invalid = F.col("reason").isNotNull()
    return (
        job.history.read()
        .unionByName(job.quarantine.read(), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count_if(~is_invalid).alias("good_rows"),
            F.count_if(is_invalid).alias("bad_rows"),
            sum_positive("inverter_actual_power").alias("energy"),
        )
    )


def stream_station_energy(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay all readings and corrections and return each station's daily energy."""
    job = StationEnergyStream(spark, new_scratch_path(spark, "energy"))
    _replay_table(spark, data_dir, "inverter_day", job.writer, batches)
    return job.result.read()


def stream_curtailment_tiers(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the station log and return today's tiers, using the latest entry for each date."""
    job = TierStream(spark, new_scratch_path(spark, "tiers"), clock)
    _replay_table(spark, data_dir, "station_day", job.writer, batches)
    return job.result.read().drop("report_date")


def stream_live_loss(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay all live readings and return today's losses, using each inverter's latest reading."""
    job = LiveLossStream(
        spark,
        new_scratch_path(spark, "live-loss"),
        build_estimate(spark, data_dir, clock),
    )
    _replay_table(spark, data_dir, "inverter_today", job.writer, batches)
    return job.result.read()


def stream_benchmark_performance(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay both input streams and return daily benchmark yield per unit of irradiation."""
    device = read_table(spark, data_dir, "device")
    job = BenchmarkPerformanceStream(
        spark, new_scratch_path(spark, "performance"), device
    )
    readings = Feed(spark, new_scratch_path(spark, "feed"), "inverter_today")
    points = Feed(spark, new_scratch_path(spark, "feed"), "irradiance_points")
    writer = job.writer(readings.stream(), points.stream())
    for readings_batch, points_batch in zip(
        split_by_arrival_time(read_table(spark, data_dir, "inverter_today"), batches),
        split_by_arrival_time(
            read_table(spark, data_dir, "irradiance_points"), batches
        ),
        strict=True,
    ):
        run_concurrently(
            spark,
            partial(readings.deliver, readings_batch),
            partial(points.deliver, points_batch),
        )
        run_available_now(writer)
    return job.result.read()


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    writer_of: Callable[[DataFrame], DataStreamWriter],
    batches: int,
) -> None:
    feed = Feed(spark, new_scratch_path(spark, "feed"), table)
    input_batches = split_by_arrival_time(read_table(spark, data_dir, table), batches)
    replay(input_batches, feed.deliver, writer_of(feed.stream()))
