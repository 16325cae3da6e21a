import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridshade.operators.rows import exact_median, explode_copies
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.schemas import LONG, TEXT, table_schema
from tests.fleet import CLOCK, Fleet, create_df, collect_sorted_rows


def test_explode_copies_preserves_counts_across_chunk_boundaries(spark):
    counts = [
        (f"row of {copies}", copies) for copies in (1, 2, 4095, 4096, 4097, 10_000)
    ]
    exploded_df = explode_copies(
        create_df(spark, counts, table_schema(name=TEXT, copies=LONG))
    )
    assert collect_sorted_rows(exploded_df.groupBy("name").count()) == sorted(counts)


def test_median_is_exact_for_small_large_and_tied_groups(spark):
    rng = np.random.default_rng(5)
    groups = [rng.lognormal(size=size) for size in (1, 2, 3, 4, 1000, 300_000, 300_001)]
    groups += [np.repeat([1.0, 2.0], 60_000), np.sort(rng.random(200_000))]
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in enumerate(groups)
    )
    medians_df = exact_median(
        spark.createDataFrame(pa.table(pdf)), ["key"], "value", "median"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, pytest.approx(np.median(values), rel=1e-15))
        for key, values in enumerate(groups)
    ]


def test_keeps_latest_version_even_if_null_and_breaks_ties_by_max_value(spark):
    earlier_load_time = CLOCK.earlier(days=1).now
    fleet = Fleet()
    fleet.history(1, "withdrawn", 3, 400, loaded=earlier_load_time)
    fleet.history(1, "withdrawn", 3, None)
    for energy, capacity in [
        (math.nan, 9),
        (math.inf, 9),
        (-5, None),
        (-5, 7),
        (-6, 8),
    ]:
        fleet.history(1, "tied", 3, energy, capacity)
    fleet.history(1, None, 3, 400)
    current_df = HISTORY_VERSIONS.current(fleet.sources(spark)["inverter_day"])
    assert collect_sorted_rows(
        current_df, "device_code", "inverter_actual_power", "device_capacity"
    ) == [
        ("tied", -5, 7),
        ("withdrawn", None, 100),
    ]
