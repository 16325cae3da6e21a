import pytest
from pyspark.sql import functions as F

from gridshade.operators.bloom import BloomFilter

KEYS = ["station", "day"]
STATIONS, DAYS = 3000, 60


@pytest.fixture
def rows(spark):
    """Return station-day pairs with 10% flagged as `wanted`, covering every station and day."""
    return spark.range(STATIONS * DAYS).selectExpr(
        f"id div {DAYS} AS station",
        f"id % {DAYS} AS day",
        "(station + day) % 10 = 0 AS wanted",
    )


def count_bloom_matches(bloom, df):
    return (
        bloom.sieve(df)
        .select(F.count_if("wanted"), F.count_if(~F.col("wanted")))
        .first()
    )


def test_no_false_negatives_and_few_false_positives(rows):
    true_positives, false_positives = count_bloom_matches(
        BloomFilter.of(rows.where("wanted"), KEYS), rows
    )
    assert true_positives == STATIONS * DAYS / 10
    assert false_positives < 0.006 * STATIONS * DAYS


@pytest.mark.parametrize(("max_bytes", "most_others"), [(9000, 0.2), (1, 1)])
def test_saturated_filter_respects_size_limit_without_false_negatives(
    rows, max_bytes, most_others
):
    bloom = BloomFilter.of(rows.where("wanted"), KEYS, max_bytes)
    true_positives, false_positives = count_bloom_matches(bloom, rows)
    assert bloom.blocks.count() * 32 < max_bytes + 32
    assert true_positives == STATIONS * DAYS / 10
    assert false_positives <= most_others * STATIONS * DAYS


def test_keys_match_across_integer_widths(rows):
    int_key_df = rows.withColumn("station", F.col("station").cast("int"))
    assert (
        count_bloom_matches(BloomFilter.of(rows.where("wanted"), KEYS), int_key_df)[0]
        == STATIONS * DAYS / 10
    )


def test_empty_filter_matches_no_rows(rows):
    filtered_df = BloomFilter.of(rows.limit(0), KEYS).sieve(rows)
    assert (filtered_df.columns, filtered_df.count()) == (rows.columns, 0)
