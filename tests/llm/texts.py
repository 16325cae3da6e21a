"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren sta vu é zor pen dal ish tro".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in ["", *SYLLABLES] for c in ["", *SYLLABLES]
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï çode İ ΟΔΟΣ straße 光伏 😀 e\u0301 no\xa0break zero\x00byte line\u2028break unit\x1fsep",
    " leading and  trailing \n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept copy copies count rows row size sources group weight words block packet shard score "
    "counts bad original n_shingles component_id item_id tie origin file start paragraph grams "
    "payload digest a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_with_ignored_rows(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with extra rows that should not affect results.

    The extra rows are an exact duplicate, a duplicate ID with empty text, and a null ID.
    """
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, ""),
        (None, texts[first_id]),
    ]
    return add_conflicting_columns(documents(spark, rows)).repartition(3)


def index_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def run_sql(statement: str, docs: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        return connection.sql(statement).to_arrow_table()


def as_arrow(texts: dict[int, str | None]) -> pa.Table:
    return pa.table({"doc_id": list(texts), "text": list(texts.values())})
