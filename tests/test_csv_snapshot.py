import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gridshade.schemas import DOUBLE, LONG, TEXT, table_schema
from gridshade.scratch import new_scratch_path
from gridshade.sources.csv_snapshot import read_snapshot, write_snapshot
from tests.fleet import create_df, collect_sorted_rows
from tests.messy_fleet import EDGE_CASE_NAMES

SCHEMA = table_schema(first=TEXT, code=LONG, amount=DOUBLE, last=TEXT)

TEXTS = st.none() | st.text(st.sampled_from('a ,"\\\n\r\t#\0\ufeff光☀😀'), max_size=8)
ROWS = st.tuples(
    TEXTS,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.floats(allow_nan=False),
    TEXTS,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=30, max_size=60))
@example([(name, 1, 0.1 + 0.2, name) for name in [*EDGE_CASE_NAMES, "long " * 50_000]])
@example([('"\0', 1, 0.0, '\0"')])
@example([(None, None, None, None)])
@example([])
def test_snapshot_round_trip_preserves_rows(spark, rows):
    path = new_scratch_path(spark, "snapshot")
    input_df = create_df(spark, rows, SCHEMA)
    write_snapshot(input_df, path)
    assert collect_sorted_rows(
        read_snapshot(spark, path, SCHEMA)
    ) == collect_sorted_rows(input_df)


def test_read_fails_on_column_order_mismatch(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    reordered_df = create_df(spark, [("a", 1, 2.0, "z")], SCHEMA).select(
        "last", "code", "amount", "first"
    )
    write_snapshot(reordered_df, path)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_snapshot(spark, path, SCHEMA).collect()
