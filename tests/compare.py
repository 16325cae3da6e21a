"""Compare results regardless of row order, with a tolerance for floating-point sums."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridshade.queries import sql
from gridshade.schemas import SOURCE_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_sql(sql.statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=RELATIVE_TOLERANCE,
                atol=ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {
            name: (
                values.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(values.type)
                else values
            )
            for name, values in zip(table.column_names, table.columns, strict=True)
        }
    )
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    # Sort by float columns last, at single precision, so rounding errors don't affect row order.
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, table[name].cast(pa.float32()))
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
