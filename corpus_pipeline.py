"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes all of `docs`. All but the last return rows of `docs` with the input schema preserved.
Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from gridshade.llm import decontamination, near_duplicates, quality, queries, tasks
from gridshade.llm.corpus import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from `labels`.

    Null and empty texts are dropped. Each row is evaluated independently, including duplicates
    and rows with a null id.
    """
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality_documents(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`.

    Texts without words are never matched and are kept. Rows with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that quote or paraphrase a `benchmark` item.

    Null and empty texts are kept. Rows with a null id are dropped because they can't be verified.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix.

    A null source is treated as a separate source. Texts without words and rows with a null id are
    dropped, and rows that share an id count as one document.
    """
    return queries.build_training_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates; return their locations and checksums.

    A null or empty text is encoded as just the end token. Rows with a null id are ordered first.
    """
    return queries.compute_token_checksums(queries.store_tokens(docs, folder))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    The token store is written to `token_folder` if given, otherwise to the run's working directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        docs = tasks.write_down(stage(spark, docs, sf_dir, **options), name)
    return docs
