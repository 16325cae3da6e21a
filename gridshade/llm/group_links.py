"""Link matching members within each group without enumerating all pairs.

A group that fits in one task is searched there. An oversized group is split into chunks, and the
same few anchors are replicated to every chunk. Members connected to the most frequent anchor are
marked `settled` and need not be compared with each other, so a million near-duplicates cost a
million comparisons. Only the unsettled members, or the group's leaders if there are fewer of them,
are then compared with every chunk, one tile (pair of chunks) at a time. If both sets are too large,
the grouping is not selective enough and the caller's `regroup` callback supplies better groups.
No pair that affects connectivity is skipped.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.tasks import Batches

# Takes a tile's rows and returns a function that filters candidate indices to a given row's matches.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
# Takes `doc_id`s, each already connected to its `label`, and returns new group memberships in which
# every matching pair with different labels shares a group.
Regroup = Callable[[DataFrame], DataFrame]

_ANCHORS = 6
_MAX_OPEN_CHUNKS = 4
_LINK_SCHEMA = "group long, doc_id long, root long, anchor long"


def find_spanning_links(
    members: DataFrame,
    matcher: Matcher,
    chunk_weight: int,
    regroup: Regroup | None = None,
) -> DataFrame:
    """Return links (`doc_id`, `root`) spanning the connected components of each group's matches.

    Args:
        members: a materialised table of `group`, `doc_id`, `weight`, `lead` and the matcher's input
            columns. Members with `lead >= 0` are leaders, and pairs without a leader need not be
            compared. The member with the highest `lead` is the most likely to match others.
        chunk_weight: target total member weight per chunk; a tile holds two chunks.
        regroup: callback that reassigns members of groups with too many chunks left to compare.
    """
    anchors = [
        F.min_by("doc_id", F.xxhash64(F.lit(n), "doc_id")) for n in range(_ANCHORS)
    ]
    anchors.append(F.max_by("doc_id", "lead"))
    num_chunks = F.ceil(F.sum("weight") / chunk_weight)
    oversized_groups = tasks.write_down(
        members.groupBy("group")
        .agg(num_chunks.alias("chunks"), F.array(*anchors).alias("anchors"))
        .filter("chunks > 1"),
        "crowded-groups",
    )
    is_anchor = F.coalesce(F.array_contains("anchors", F.col("doc_id")), F.lit(False))
    assigned_chunk = F.array(F.coalesce(_chunk_id("chunks"), F.lit(0)))
    chunked = (
        members.join(oversized_groups, "group", "left")
        .withColumn("is_anchor", is_anchor)
        .withColumn(
            "chunk",
            F.explode(
                F.when(is_anchor, _all_chunk_ids("chunks")).otherwise(assigned_chunk)
            ),
        )
        .drop("anchors")
    )
    search = partial(_search_chunk, matcher)
    links = tasks.write_down(
        tasks.map_groups(chunked, ["group", "chunk"], search, _LINK_SCHEMA),
        "chunk-links",
    )
    spanning_links = links.select("doc_id", "root").filter("doc_id != root")
    if oversized_groups.isEmpty():
        return spanning_links

    states = _get_member_states(members, oversized_groups, links)
    unresolved_groups = tasks.write_down(
        _find_unresolved_groups(states, chunk_weight), "open-groups"
    )
    needs_regroup = F.col("open_chunks") > _MAX_OPEN_CHUNKS
    if regroup and not unresolved_groups.filter(needs_regroup).isEmpty():
        members_to_regroup = states.join(
            unresolved_groups.filter(needs_regroup), "group"
        )
        docs = members_to_regroup.groupBy("doc_id").agg(F.min("label").alias("label"))
        spanning_links = spanning_links.union(
            find_spanning_links(regroup(docs), matcher, chunk_weight)
        )
        unresolved_groups = unresolved_groups.filter(~needs_regroup)
    return spanning_links.union(
        _find_cross_chunk_links(states.join(unresolved_groups, "group"), matcher)
    )


def _chunk_id(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_chunks_col))


def _all_chunk_ids(num_chunks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_chunks_col) - 1)


def _get_member_states(
    members: DataFrame, oversized_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the members of oversized groups with their `settled` flag and component `label`."""
    most_frequent_anchor = F.mode("anchor", deterministic=True).alias("main")
    main_anchors = (
        links.filter("anchor IS NOT NULL").groupBy("group").agg(most_frequent_anchor)
    )
    main_anchors = tasks.write_down(
        main_anchors.join(oversized_groups.drop("anchors"), "group"), "main-anchors"
    )
    has_main_anchor = F.bool_or(F.col("anchor").eqNullSafe(F.col("main")))
    return tasks.write_down(
        links.join(main_anchors, "group")
        .groupBy("group", "doc_id", "chunks", "main")
        .agg(has_main_anchor.alias("settled"), F.min("root").alias("root"))
        .withColumn(
            "label", F.when(F.col("settled"), F.col("main")).otherwise(F.col("root"))
        )
        .drop("main", "root")
        .join(members, ["group", "doc_id"]),
        "crowded-members",
    )


def _find_unresolved_groups(states: DataFrame, chunk_weight: int) -> DataFrame:
    """Find groups that still need cross-chunk comparisons and choose their probe side.

    Every remaining pair includes an unsettled member and a leader, so the smaller set suffices.
    """
    unsettled_weight, leader_weight = (
        F.sum(F.when(condition, F.col("weight")).otherwise(0))
        for condition in (~F.col("settled"), F.col("lead") >= 0)
    )
    num_probe_chunks = F.ceil(F.least(unsettled_weight, leader_weight) / chunk_weight)
    return (
        states.groupBy("group")
        .agg(
            num_probe_chunks.alias("open_chunks"),
            (leader_weight < unsettled_weight).alias("by_leaders"),
        )
        .filter("open_chunks > 0")
    )


def _find_cross_chunk_links(states: DataFrame, matcher: Matcher) -> DataFrame:
    in_probe_set = F.when(F.col("by_leaders"), F.col("lead") >= 0).otherwise(
        ~F.col("settled")
    )
    states = states.withColumn("is_open", in_probe_set)
    probes = (
        states.filter("is_open")
        .withColumns({"seeks": F.lit(True), "open_chunk": _chunk_id("open_chunks")})
        .withColumn("chunk", F.explode(_all_chunk_ids("chunks")))
    )
    candidates = states.withColumns(
        {"seeks": F.lit(False), "chunk": _chunk_id("chunks")}
    ).withColumn("open_chunk", F.explode(_all_chunk_ids("open_chunks")))
    return tasks.map_groups(
        probes.unionByName(candidates),
        ["group", "open_chunk", "chunk"],
        partial(_search_tile, matcher),
        "doc_id long, root long",
    )


def _search_chunk(matcher: Matcher, key: tuple[int, ...], batches: Batches) -> Batches:
    """Find a chunk's connected components by breadth-first search over the unvisited rows."""
    rows = pa.concat_batches(list(batches))
    ids = rows["doc_id"].to_numpy()
    find_matches = matcher(rows)
    is_anchor = rows["is_anchor"].to_numpy(zero_copy_only=False)
    roots, anchors = ids.copy(), ids.copy()
    unvisited = np.ones(len(ids), bool)
    has_anchor = np.zeros(len(ids), bool)
    for start in range(len(ids)):
        if not unvisited[start]:
            continue
        unvisited[start], component = False, [start]
        for row in component:
            candidates = np.flatnonzero(unvisited)
            if not len(candidates):
                break
            matched = find_matches(row, candidates)
            unvisited[matched] = False
            component.extend(matched.tolist())
        roots[component] = ids[component].min()
        if len(component_anchors := ids[component][is_anchor[component]]):
            anchors[component], has_anchor[component] = component_anchors.min(), True
    yield pa.record_batch(
        [np.full(len(ids), key[0]), ids, roots, pa.array(anchors, mask=~has_anchor)],
        ["group", "doc_id", "root", "anchor"],
    )


def _search_tile(matcher: Matcher, _: tuple[int, ...], batches: Batches) -> Batches:
    """Compare probe rows with one chunk, checking pairs within the probe set in one direction only."""
    rows = pa.concat_batches(list(batches))
    ids = rows["doc_id"].to_numpy()
    initial_labels = rows["label"].to_numpy()
    find_matches = matcher(rows)
    is_probe_row, in_probe_set = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("seeks", "is_open")
    )
    labels = initial_labels.copy()
    for row in np.flatnonzero(is_probe_row):
        is_candidate = (
            ~is_probe_row & (labels != labels[row]) & (~in_probe_set | (ids > ids[row]))
        )
        matched = find_matches(row, np.flatnonzero(is_candidate))
        if len(matched):
            labels[np.isin(labels, labels[matched])] = labels[row]
    label_changes = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    yield pa.record_batch(
        [label_changes[0].copy(), label_changes[1].copy()], ["doc_id", "root"]
    )
