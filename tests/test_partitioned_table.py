from pathlib import Path

import pytest
from pyspark.sql import functions as F
from gridshade.schemas import DATE, LONG, table_schema
from gridshade.sources.partitioned import PartitionedTable
from gridshade.sources.tables import read_table
from tests.fleet import day, create_df, collect_sorted_rows

SCHEMA = table_schema(report_date=DATE, amount=LONG)
INITIAL_ROWS = [(day(1), 1), (day(0), 2), (day(0), 3)]


@pytest.fixture
def table(spark, tmp_path):
    populated_table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    populated_table.append(create_df(spark, INITIAL_ROWS, SCHEMA))
    return populated_table


def list_partition_files(table, partition):
    return sorted(Path(table.folder_of(partition)).iterdir())


def test_replace_preserves_files_in_other_partitions(spark, table):
    original_files = list_partition_files(table, day(1))
    for _ in range(2):
        table.replace(create_df(spark, [(day(0), 9)], SCHEMA), [day(0)])
    assert collect_sorted_rows(table.read()) == [(day(1), 1), (day(0), 9)]
    assert list_partition_files(table, day(1)) == original_files


def test_replace_with_empty_df_clears_partition_for_external_readers(spark, table):
    table.replace(create_df(spark, [], SCHEMA), [day(0)])
    assert collect_sorted_rows(spark.read.parquet(table.path), *SCHEMA.names) == [
        (day(1), 1)
    ]


@pytest.mark.parametrize("stray_day", [day(1), None])
def test_row_outside_target_partitions_fails_without_modifying_table(
    spark, table, stray_day
):
    with pytest.raises(Exception, match="not among those being replaced"):
        table.replace(create_df(spark, [(day(0), 9), (stray_day, 9)], SCHEMA), [day(0)])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_recover_completes_rewrite_interrupted_during_swap(spark, table, monkeypatch):
    def clear_partition_and_fail(_df, _partitions):
        PartitionedTable.replace(table, create_df(spark, [], SCHEMA), [day(0)])
        raise InterruptedError

    monkeypatch.setattr(table, "replace", clear_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.rewrite([day(1), day(0)], lambda df: df.where(F.col("amount") != 2))

    reopened_table = PartitionedTable(spark, table.path, SCHEMA)
    reopened_table.recover()
    assert collect_sorted_rows(reopened_table.read()) == [(day(1), 1), (day(0), 3)]
    assert collect_sorted_rows(spark.read.parquet(table.path), *SCHEMA.names) == [
        (day(1), 1),
        (day(0), 3),
    ]
