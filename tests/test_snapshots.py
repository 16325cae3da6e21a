"""Tests that commits are atomic and durable under writer failures and concurrent writes."""

import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from gridshade import cli
from gridshade.concurrency import run_concurrently
from gridshade.schemas import DATE, LONG, table_schema
from gridshade.sources import snapshots
from gridshade.sources.manifest import CommitConflict, Manifest
from gridshade.sources.partitioned import PartitionedTable
from gridshade.sources.snapshots import SnapshotTable, open_daily_table
from gridshade.sources.storage import Storage
from tests.fleet import day, create_df, collect_sorted_rows

SCHEMA = table_schema(report_date=DATE, amount=LONG)
INITIAL_ROWS = [(day(2), 1), (day(1), 2), (day(0), 3)]
# The replay overwrites the last two date partitions but has rows for only one, so it must clear the other.
REPLAYED_ROWS = [(day(2), 1), (day(1), 9)]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = SnapshotTable(spark, str(tmp_path / "table"), SCHEMA)
    seeded_table.replace(
        create_df(spark, INITIAL_ROWS, SCHEMA), [day(2), day(1), day(0)]
    )
    return seeded_table


def replay(table):
    table.replace(create_df(table.spark, [(day(1), 9)], SCHEMA), [day(1), day(0)])


def test_concurrent_commits_do_not_lose_updates(spark, tmp_path):
    def increment_counter(name):
        manifest = Manifest(spark, str(tmp_path))
        return [
            manifest.commit(lambda state: state | {name: state.get(name, 0) + 1})
            for _ in range(5)
        ]

    versions = run_concurrently(
        spark, *(partial(increment_counter, name) for name in "abcdef")
    )
    assert sorted(sum(versions, [])) == list(range(1, 31))
    assert Manifest(spark, str(tmp_path)).read() == dict.fromkeys("abcdef", 5)


def test_repeated_commit_conflicts_raise_without_overwriting(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))

    def update_with_conflict(_):
        manifest.commit(lambda _: {"by": "the other"})
        return {"by": "the slow one"}

    with pytest.raises(CommitConflict):
        manifest.commit(update_with_conflict)
    assert {manifest.read(version)["by"] for version in manifest.versions()} == {
        "the other"
    }


@pytest.mark.parametrize(
    ("step", "done", "expected"),
    [
        ("write_json", False, INITIAL_ROWS),
        ("write_json", True, INITIAL_ROWS),
        ("rename", True, REPLAYED_ROWS),
    ],
)
def test_interrupted_replay_is_atomic(table, monkeypatch, step, done, expected):
    original_method = getattr(Storage, step)

    def simulate_failure(*args):
        if done:
            original_method(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, step, simulate_failure)
        replay(table)
    assert collect_sorted_rows(table.read()) == expected
    replay(table)
    assert collect_sorted_rows(table.read()) == REPLAYED_ROWS


def test_abandoned_folders_lists_only_old_uncommitted_writes(
    spark, table, monkeypatch, capsys
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "rename", Mock(side_effect=InterruptedError))
        replay(table)
    replay(table)
    Path(table.path, "_batches", "1-notes").mkdir()
    assert table.abandoned_folders(timedelta(hours=1)) == []
    with pytest.raises(ValueError):
        table.abandoned_folders(timedelta())

    monkeypatch.setattr(snapshots, "time", Mock(time=lambda: time.time() + 2 * 3600))
    cli.run(
        spark, cli.parse_args(["folders", "--target", table.path, "--abandoned", "1"])
    )
    (abandoned_folder,) = capsys.readouterr().out.split()
    shutil.rmtree(abandoned_folder)
    assert collect_sorted_rows(table.read()) == REPLAYED_ROWS
    assert collect_sorted_rows(table.read(version=1)) == INITIAL_ROWS


def test_reads_support_snapshot_isolation_and_time_travel(table):
    snapshot_df = table.read()
    replay(table)
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(version=1))
        == INITIAL_ROWS
    )
    assert collect_sorted_rows(table.read([day(1), day(0)])) == [(day(1), 9)]
    assert table.read(version=0).isEmpty()
    with pytest.raises(LookupError):
        table.read(version=3)


def test_replay_supersedes_only_target_partitions(table):
    original_folders = table.folders()
    replay(table)
    assert table.folders()[0] == original_folders[0]
    assert table.superseded_folders() == original_folders[1:]
    files = [
        path for folder in table.folders() for path in Path(folder).glob("*.parquet")
    ]
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    assert [tuple(row.values()) for row in rows] == REPLAYED_ROWS


def test_restore_rolls_back_selected_partitions_and_is_reversible(table):
    replay(table)
    assert table.restore(1, [day(0)]) == 3
    assert collect_sorted_rows(table.read()) == [*REPLAYED_ROWS, (day(0), 3)]
    table.restore(1, [day(1), day(0)])
    assert table.folders() == table.folders(version=1)
    assert table.superseded_folders() == table.folders([day(1)], version=2)
    table.restore(2, [day(1), day(0)])
    assert collect_sorted_rows(table.read()) == REPLAYED_ROWS


def test_restore_of_deleted_files_or_unknown_version_fails_without_commit(table):
    replay(table)
    shutil.rmtree(table.superseded_folders()[0])
    with pytest.raises(FileNotFoundError):
        table.restore(1, [day(1), day(0)])
    with pytest.raises(LookupError):
        table.restore(9, [day(0)])
    assert table.manifest.versions() == [1, 2]


def test_changes_omits_unchanged_rows_and_reads_only_rewritten_partitions(spark, table):
    rows = [(day(1), 2), (day(1), None), (day(1), None)]
    table.replace(create_df(spark, rows, SCHEMA), [day(1), day(0)])
    changes = table.changes(since=1)
    assert set(map(tuple, changes.collect())) == {(day(1), None, 2), (day(0), 3, -1)}
    assert not any(str(day(2)) in path for path in changes.inputFiles())
    assert collect_sorted_rows(table.changes(since=0, until=1)) == [
        (*row, 1) for row in INITIAL_ROWS
    ]
    assert table.changes(since=2).isEmpty()


def test_concurrent_writes_to_different_partitions_are_preserved(spark, table):
    def write_partition(days_ago):
        SnapshotTable(spark, table.path, SCHEMA).replace(
            create_df(spark, [(day(days_ago), 7)], SCHEMA), [day(days_ago)]
        )

    run_concurrently(
        spark, *(partial(write_partition, days_ago) for days_ago in range(4))
    )
    assert collect_sorted_rows(table.read()) == [
        (day(days_ago), 7) for days_ago in (3, 2, 1, 0)
    ]


@pytest.mark.parametrize("stray_day", [day(1), None])
def test_row_outside_target_partitions_aborts_write(spark, table, stray_day):
    with pytest.raises(Exception, match="not among those being replaced"):
        table.replace(create_df(spark, [(day(0), 9), (stray_day, 9)], SCHEMA), [day(0)])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_open_daily_table_preserves_existing_layout(spark, table, tmp_path):
    plain_table = open_daily_table(spark, str(tmp_path / "plain"), SCHEMA, plain=True)
    plain_table.replace(create_df(spark, [(day(0), 1)], SCHEMA), [day(0)])
    assert isinstance(
        open_daily_table(spark, plain_table.path, SCHEMA), PartitionedTable
    )
    assert isinstance(
        open_daily_table(spark, table.path, SCHEMA, plain=True), SnapshotTable
    )
