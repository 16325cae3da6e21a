"""Group near-duplicate documents using b-bit MinHash.

1. Compute a sketch of every text in one scan. Documents with identical shingle sets are
   deduplicated to one representative.
2. Compare representatives that share an LSH band by their packed b-bit signatures. If a common
   passage fills a bucket with dissimilar documents, they are rebucketed by rare shingles.
3. Verify each cluster of candidate pairs against the full shingle sets. Clusters of false
   positives, such as pages that share a template, are rebucketed in the same way.
4. Take the connected components of the verified edges as the duplicate groups.

For most documents only the sketch is shuffled, and no step enumerates all pairs in a group.

Edge cases: a text that is null or has no words has no shingles and forms a singleton group. Texts
are never truncated. Rows with a null `doc_id` are dropped, and for a duplicate `doc_id` the
greatest text is used. Other columns are ignored, and empty input produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gridshade.llm import tasks
from gridshade.llm.components import connected_components
from gridshade.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    quoted,
    prefilter_by_keys,
)
from gridshade.llm.group_links import find_spanning_links
from gridshade.llm.minhash import MinHash
from gridshade.llm.tasks import Batches
from gridshade.llm.word_arrays import concat_ranges, start_offsets

# When sizing chunks, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 500


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_documents: int = 1000
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Args:
        chunk_documents: number of bucket or cluster members that a task searches at once. Affects
            performance only, not the result.

    Returns:
        One row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        group) and `kept`.
    """
    texts = get_document_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"
    sketches = tasks.write_down(
        tasks.map_batches(texts, partial(_compute_sketches, minhash), schema),
        "sketches",
    )
    duplicates = _find_identical_sets(sketches)
    distinct = sketches.filter("n_shingles > 0").join(duplicates, "doc_id", "left_anti")
    attach_sets = partial(
        _attach_shingle_sets, sketches=sketches, texts=texts, minhash=minhash
    )

    def bucket_by_rare_shingles(df: DataFrame) -> DataFrame:
        return _by_rare_shingles(
            attach_sets(tasks.write_down(df, "regrouped")), minhash
        )

    bands = distinct.selectExpr(
        "doc_id", "explode(bands) AS group", "doc_id AS label", "0 AS lead"
    )
    candidate_edges = find_spanning_links(
        _attach_signatures(_find_shared_buckets(bands), sketches),
        partial(_SignatureMatcher, minhash),
        chunk_documents,
        regroup=lambda df: _attach_signatures(bucket_by_rare_shingles(df), sketches),
    )
    clusters = connected_components(candidate_edges).toDF("doc_id", "group")
    verified_edges = find_spanning_links(
        attach_sets(clusters.withColumn("lead", F.lit(0))),
        partial(_ShingleSetMatcher, minhash),
        chunk_documents,
        regroup=lambda df: attach_sets(bucket_by_rare_shingles(df)),
    )
    groups = connected_components(verified_edges).toDF("original", "component_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(duplicates, "doc_id", "left")
        .withColumn("original", F.coalesce("original", "doc_id"))
        .join(groups, "original", "left")
        .withColumn("component_id", F.coalesce("component_id", "original"))
        .select("doc_id", "n_shingles", "component_id")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    drop_ids = (
        find_near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    deduplicated = docs.join(
        tasks.write_down(drop_ids, "near-duplicates"), "doc_id", "left_anti"
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for block in tasks.text_blocks(batches):
        shingle_sets = minhash.shingle_sets(block["text"])
        bands, signatures = minhash.sketches(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": _to_list_array(list(signatures)),
                "bands": _to_list_array(list(bands)),
            }
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Reinterpret each array's bytes as a list of int64 values (Spark longs)."""
    offsets = np.cumsum([0, *(row.nbytes // 8 for row in arrays)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's `doc_id` to `original`, the smallest id with the same shingle set."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    originals = tasks.write_down(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("documents"))
        .filter("documents > 1"),
        "originals",
    )
    duplicates = digests.join(originals, "digest").filter("doc_id != original")
    return tasks.write_down(duplicates.select("doc_id", "original"), "copies")


def _find_shared_buckets(keys: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple labels, deduplicating buckets by membership."""
    buckets = tasks.write_down(
        keys.groupBy("group")
        .agg(
            F.min("label").alias("first"),
            F.max("label").alias("last"),
            F.bit_xor(F.xxhash64("doc_id", F.col("lead") >= 0)).alias("members"),
        )
        .filter("first != last")
        .groupBy("first", "members")
        .agg(F.min("group").alias("group"))
        .select("group"),
        "buckets",
    )
    return (
        prefilter_by_keys(keys, buckets, "group").join(buckets, "group").drop("label")
    )


def _by_rare_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket documents using prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).

    The filters produce no false negatives. With shingles sorted by ascending frequency, the overlap
    of two sets is bounded by their suffix lengths at the first shared shingle. Each shingle thus
    gives its set a `reach`: the size of the largest set it could still match from that position.
    In a matching pair, the smaller set has a reach of at least its own size and is called a leader.
    Each bucket keeps only documents that could match a leader. At a similarity threshold of 0.75,
    pages that are less than 6/7 template produce no buckets.
    """
    percent = minhash.min_percent
    size = F.col("n_shingles")
    reach = F.col("reach")
    shingles = docs.select(
        "doc_id", "label", size, F.explode("shingles").alias("group")
    )
    counts = tasks.write_down(shingles.groupBy("group").count(), "shingle-counts")
    position = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("count", "group")) - 1
    )
    prefixes = tasks.write_down(
        shingles.join(counts, "group")
        .withColumn(
            "reach", F.floor((100 + percent) * (size - position) / percent) - size
        )
        .filter((100 * reach >= percent * size) & (F.col("count") > 1)),
        "rarest",
    )
    leader_bounds = tasks.write_down(
        prefixes.filter(reach >= size)
        .groupBy("group")
        .agg(F.min(size).alias("least_size"), F.max(reach).alias("most_reach")),
        "bucket-leaders",
    )
    keys = (
        prefixes.join(leader_bounds, "group")
        .filter((reach >= F.col("least_size")) & (size <= F.col("most_reach")))
        .select("doc_id", "group", "label", (reach - size).alias("lead"))
    )
    return tasks.write_down(_find_shared_buckets(keys), "rare-buckets")


def _attach_signatures(members: DataFrame, sketches: DataFrame) -> DataFrame:
    joined = members.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    return tasks.write_down(joined.withColumn("weight", F.lit(1)), "bucket-members")


def _attach_shingle_sets(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    with_signatures = members.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    with_shingles = tasks.map_batches(
        with_signatures.join(prefilter_by_keys(texts, members), "doc_id"),
        partial(_shingle_texts, minhash),
        StructType(
            [*with_signatures.schema, StructField("shingles", ArrayType(LongType()))]
        ),
    )
    weight = 1 + F.col("n_shingles") / _SHINGLES_PER_DOCUMENT
    return tasks.write_down(
        with_shingles.withColumn("weight", weight), "cluster-members"
    )


def _shingle_texts(minhash: MinHash, batches: Batches) -> Batches:
    for block in tasks.text_blocks(batches):
        shingle_sets = _to_list_array(minhash.shingle_sets(block["text"]))
        yield block.drop_columns("text").append_column("shingles", shingle_sets)


class _SignatureMatcher:
    """Select pairs that pass the length filter and the minimum b-bit similarity estimate."""

    def __init__(self, minhash: MinHash, batch: pa.RecordBatch) -> None:
        self.minhash = minhash
        self.sizes = batch["n_shingles"].to_numpy()
        packed_signatures = batch["signature"].flatten().to_numpy().view(np.uint64)
        self.signatures = packed_signatures.reshape(len(batch), -1)

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        size = self.sizes[row]
        sizes = self.sizes[candidates]
        candidates = candidates[
            self.minhash.is_link(np.minimum(size, sizes), size, sizes)
        ]
        estimates = self.minhash.estimate(
            self.signatures[row], self.signatures[candidates]
        )
        return candidates[estimates >= self.minhash.least_estimate]


class _ShingleSetMatcher(_SignatureMatcher):
    """Verify signature matches by counting their shared shingles."""

    def __init__(self, minhash: MinHash, batch: pa.RecordBatch) -> None:
        super().__init__(minhash, batch)
        unique, self.codes = np.unique(
            batch["shingles"].flatten().to_numpy(), return_inverse=True
        )
        self.starts = start_offsets(self.sizes)
        self.marked = np.zeros(len(unique), bool)

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = super().__call__(row, candidates)
        if not len(candidates):
            return candidates
        size = self.sizes[row]
        sizes = self.sizes[candidates]
        row_codes = self.codes[self.starts[row] :][:size]
        self.marked[row_codes] = True
        hits = self.marked[self.codes[concat_ranges(self.starts[candidates], sizes)]]
        self.marked[row_codes] = False
        intersection_sizes = np.add.reduceat(hits, start_offsets(sizes), dtype=np.int64)
        return candidates[self.minhash.is_link(intersection_sizes, size, sizes)]
