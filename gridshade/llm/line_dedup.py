"""Deduplicate lines across documents to remove boilerplate such as menus, notices and signatures.

Lines are exploded, normalized and hashed, and only the hashes are shuffled to count distinct
documents per line. The positions of lines that meet the threshold are then joined back to their
documents, which are reassembled without those lines.

Salting keeps very common lines from becoming hot keys: each document is assigned to one of
`_NUM_SALT_BUCKETS` buckets, lines are counted and joined per bucket, and only a line's bucket
totals are combined in a single task.

Edge cases: null or empty text is treated as one empty line. Long texts and lines are not truncated.
Rows with a null `doc_id` are dropped, and duplicate IDs resolve to the maximum text. A line
repeated within a document counts once, and its occurrences are all kept or all dropped. Other
columns are ignored. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.corpus import ascii_lower, get_document_texts, let

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NUM_SALT_BUCKETS = 1024
# Two 64-bit hashes, since a single one would collide thousands of times over a trillion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that are repeated across documents.

    Text is split on `\\n`. Lines are compared after trimming ASCII whitespace and lowercasing A-Z,
    but retained lines are output unchanged.

    Args:
        min_documents: minimum number of documents a line must appear in to count as repeated.
        min_chars: lines with fewer code points than this after trimming are always kept.
        keep_first: whether to keep a repeated line in the document with the lowest `doc_id`.

    Returns:
        `doc_id`, the remaining `text`, `n_lines` before deduplication, `n_dropped`, and
        `dropped_lines`, the sorted zero-based positions of the removed lines.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    texts = get_document_texts(docs)
    lines = tasks.write_down(_hash_lines(texts, min_chars), "lines")
    repeated = tasks.write_down(
        _find_repeated_lines(lines, min_documents), "repeated-lines"
    )
    duplicates = lines.join(repeated, [*_HASH_COLUMNS, "salt"])
    if keep_first:
        duplicates = duplicates.filter(F.col("doc_id") != F.col("first_id"))
    drop_positions = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("at")
    )
    # Positions scale with the corpus, so use a shuffle hash join: one shuffle of the texts, no sort.
    drop_positions = tasks.write_down(drop_positions, "dropped-lines").hint(
        "shuffle_hash"
    )
    return _reassemble_texts(texts.join(drop_positions, "doc_id", "left"))


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    normalized = lines.filter(F.length(stripped) >= min_chars).withColumn(
        "key", ascii_lower(stripped)
    )
    return normalized.select(
        "doc_id",
        "position",
        *(
            F.xxhash64(F.lit(seed), "key").alias(name)
            for seed, name in enumerate(_HASH_COLUMNS)
        ),
        F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALT_BUCKETS))
        .cast("int")
        .alias("salt"),
    )


def _find_repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per repeated line and salt bucket it occurs in, with its global `first_id`."""
    bucket_counts = lines.groupBy(*_HASH_COLUMNS, "salt").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first_id")
    )
    window = Window.partitionBy(_HASH_COLUMNS)
    totals = {
        "documents": F.sum("documents").over(window),
        "first_id": F.min("first_id").over(window),
    }
    return bucket_counts.withColumns(totals).filter(F.col("documents") >= min_documents)


def _reassemble_texts(texts: DataFrame) -> DataFrame:
    def join_retained_lines(lines: Column) -> Column:
        keep_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "at")
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    lines = F.split("text", "\n")
    drop_positions = F.coalesce("at", F.array())
    return texts.select(
        "doc_id",
        F.when(F.col("at").isNull(), F.col("text"))
        .otherwise(let(lines, join_retained_lines))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(drop_positions).cast("long").alias("n_dropped"),
        drop_positions.alias("dropped_lines"),
    )
