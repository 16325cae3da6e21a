"""Corpus table helpers and column expressions shared by all text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BITMAP_WORDS = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing columns in order.

    Only the ids are shuffled unless duplicates exist.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if (
        df.groupBy(id_column)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return df
    sortable_cols = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    max_row = F.max_by(F.struct("*"), F.struct(*map(quoted, sortable_cols)))
    return df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, fill null text with "", and apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df`, to reduce the shuffle in a later join.

    The keys are hashed into a broadcast bitmap capped at about a million words, regardless of the
    key count. False positives increase as the bitmap fills, but there are no false negatives.
    """
    word_index = F.pmod(
        F.shiftright(F.xxhash64(key), 6), F.lit(_MAX_BITMAP_WORDS)
    ).alias("sieve_word")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("sieve_bits"))
    matched = df.select("*", word_index).join(F.broadcast(bitmap), "sieve_word")
    return matched.filter(F.col("sieve_bits").bitwiseAND(bit_mask) != 0).select(
        df.columns
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
