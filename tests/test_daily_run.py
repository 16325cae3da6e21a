"""Test the daily job through the Python API and the CLI."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from gridshade import cli
from gridshade.config import Config
from gridshade.plans.extract import StagingArea, extract_and_stage
from gridshade.schemas import PUBLISHED_LOSS
from gridshade.sources.history_cache import HistoryCache
from gridshade.sources.snapshots import SnapshotTable
from gridshade.sources.tables import Sources, read_table
from gridshade.streaming.feeds import Feed
from tests.compare import assert_same_rows, run_reference_query
from tests.fleet import CLOCK, HEADER, NOW, Fleet, day
from tests.plans import execute_and_get_plan, find_file_scans


@pytest.fixture
def command(spark, messy_dir):
    def run(name, *args):
        argv = [
            name,
            "--sources",
            messy_dir,
            "--clock",
            NOW.isoformat(),
            *map(str, args),
        ]
        cli.run(spark, cli.parse_args(argv))

    return run


@pytest.fixture
def target(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "result"), PUBLISHED_LOSS)


def test_refresh_applies_late_corrections_to_cache(spark, command, tmp_path, capsys):
    stale_fleet = Fleet()
    stale_fleet.history(1, "A", 1, 1)
    cache = HistoryCache(spark, str(tmp_path / "history"))
    cache.fill(stale_fleet.sources(spark).history_of_days, [day(2), day(1)])
    for expected in ([str(day(1))], []):
        command("refresh", "--staging", tmp_path, "--since", day(1))
        assert capsys.readouterr().out.split() == expected
    assert cache.stored_days() == {day(2): 1, day(1): 2}


def test_station_list_is_computed_once_without_count_action(
    spark, messy_dir, tmp_path, written_plans, monkeypatch
):
    class SpyStagingArea(StagingArea):
        def write(self, name, df):
            log_scans[name] = len(
                find_file_scans(execute_and_get_plan(df), "limit_power")
            )

    log_scans = {}
    sources = Sources.from_folder(spark, messy_dir)
    monkeypatch.setattr(DataFrame, "count", None)
    report = extract_and_stage(CLOCK, sources, SpyStagingArea(spark, str(tmp_path)))
    assert (
        report.curtailed_stations
        == run_reference_query("curtailed_stations", messy_dir).num_rows
    )
    assert [len(find_file_scans(plan, "limit_power")) for plan in written_plans] == [1]
    assert log_scans == {"log": 1, "registry": 0, "today": 0, "irradiation": 0}


def test_cli_runs_stream_by_name(spark, command, messy_dir, tmp_path):
    feed = Feed(spark, str(tmp_path / "feeds" / "station_day"), "station_day")
    feed.deliver(read_table(spark, messy_dir, "station_day"))
    command(
        "stream", "tiers", "--feeds", tmp_path / "feeds", "--folder", tmp_path / "job"
    )
    result_df = spark.read.parquet(str(tmp_path / "job" / "result")).drop(
        "report_date", "bucket"
    )
    assert_same_rows(
        result_df, run_reference_query("stream_curtailment_tiers", messy_dir)
    )


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_starts_without_input_data(command, tmp_path, name):
    command("stream", name, "--feeds", tmp_path / "feeds", "--folder", tmp_path / "job")
    assert (tmp_path / "job" / "checkpoint").is_dir()


def test_uses_existing_csv_cache_and_lists_expired_files(command, tmp_path, capsys):
    cache_dir = tmp_path / "cache"
    cache_dir.mkdir()
    for name in ("inverter_d_20231130.csv", "inverter_d_20231201.csv"):
        (cache_dir / name).write_text(HEADER)
    path_args = ["--staging", tmp_path / "staging", "--cache", cache_dir]
    command("extract", *path_args)
    command("expired", *path_args)
    assert capsys.readouterr().out.split() == [
        f"file:{cache_dir}/inverter_d_20231130.csv"
    ]


def test_rejects_missing_publish_target_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.parse_args(["daily-run", "--sources", "in", "--staging", "staging"])


def test_query_rejects_unsupported_settings(tmp_path):
    path = tmp_path / "fleet.toml"
    path.write_text("estimate = { pool_benchmarks = true }")
    with pytest.raises(SystemExit):
        cli.parse_args(
            ["query", "capacity_loss", "--sources", "in", "--config", str(path)]
        )


def test_config_file_sets_thresholds_calendar_and_databases(
    spark, tmp_path, monkeypatch
):
    # The JDBC URL and password are dummy values.
    monkeypatch.setenv("REPORTS_PASSWORD", "made-up")
    path = tmp_path / "fleet.toml"
    path.write_text("""
        estimate = { pool_benchmarks = true, inverter_types = [201] }
        calendar = { lookback_days = 30 }
        tables.result = { database = "reports", name = "daily_loss" }

        [databases.reports]
        url = "jdbc:none://reports"
        password = "${REPORTS_PASSWORD}"
        connections = 2
        """)
    config = Config.load(str(path))
    table = config.table(spark, "result")
    assert config.settings().pool_benchmarks
    assert config.clock(NOW).window_start == day(30)
    assert (table.name, table.database.connections) == ("daily_loss", 2)
    assert table.database.properties == {"password": "made-up"}


def test_config_rejects_unknown_table_name():
    with pytest.raises(ValueError, match="inverter_days"):
        Config(tables={"inverter_days": {}})
