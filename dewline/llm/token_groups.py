"""Jaccard set similarity self-join using the token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each matrix row is the union of one group's tokens. A
set's candidate groups are those that share one of its rarest tokens, as any group containing a match must (prefix
filtering). Its overlap with a group's union is an upper bound on its overlap with each member, so members are compared
only if that bound reaches the threshold. Verification returns link counts and a spanning forest instead of all pairs.

Each input set has a ``node`` id, a ``size``, the number of ``copies`` it represents, and the tokens ``shared`` with any
other set, sorted rarest first. ``probes`` is the prefix length: linked sets always have a prefix token in common.
``anchor`` is a grouping key that similar sets should usually share. It affects performance only, not the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dewline.llm.arrays import parent_indices
from dewline.llm.tables import materialize_and_clean_shuffle
from dewline.operators.components import connected_components
from dewline.operators.groups import join_summary
from dewline.scratch import materialize_lookup

GROUP_SIZE = 512

# Token budget per member: a group fits ``group_size`` sets of this size, or fewer larger sets.
_MEMBER_TOKENS = 512


class _GroupMembers(NamedTuple):
    """The sets in one group: their node ids, sizes, copy counts and flattened shared tokens."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray


def all_links(sets: DataFrame, percent: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Return rows of ``node``, ``root`` and ``links``. A node's ``links`` sum to the total copies of its matching sets,
    and the node-to-root edges have the same connected components as the full similarity graph.

    Counting all links in a cluster of m distinct, similar sets verifies about (m / ``group_size``)^2 / 2 group pairs.
    """
    groups = _build_groups(
        sets.withColumn("island", lit(None).cast("long")),
        _find_oversized_anchors(sets, group_size),
    )
    return _verify_group_pairs(groups, _all_candidate_pairs(groups), percent)


def connecting_links(
    sets: DataFrame, percent: int, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return edges with the same components as :func:`all_links`, where ``links`` only indicates that a match exists.

    A first pass compares each group in a large cluster with just one other group. This merges most of the cluster
    into one component (the ``island`` column), and the full search then skips comparisons within that component.
    """
    sets, oversized_anchors = sets.withColumn(
        "island", lit(None).cast("long")
    ), _find_oversized_anchors(sets, group_size)
    if oversized_anchors.isEmpty():
        groups = _build_groups(sets, oversized_anchors)
        return _verify_group_pairs(groups, _all_candidate_pairs(groups), percent)

    initial_groups = _build_groups(
        sets.join(oversized_anchors, "anchor", "left_semi"), oversized_anchors
    )
    initial_links = _verify_group_pairs(
        initial_groups, _largest_candidate_pairs(initial_groups), percent
    )
    components = connected_components(initial_links.select("node", "root"))
    large_components = (
        components.groupBy("component").count().filter(2 * col("count") >= group_size)
    )
    component_labels = join_summary(
        components, large_components, ["component"], "left_semi"
    ).toDF("node", "island")
    sets = sets.drop("island").join(
        materialize_lookup(component_labels), "node", "left"
    )
    sets = sets.withColumn("anchor", coalesce("island", "anchor"))
    groups = _build_groups(sets, _find_oversized_anchors(sets, group_size))
    return initial_links.union(
        _verify_group_pairs(groups, _all_candidate_pairs(groups), percent)
    )


def _find_oversized_anchors(sets: DataFrame, group_size: int) -> DataFrame:
    """Return each ``anchor`` whose sets do not fit in one group, with the number of groups needed as ``parts``."""
    groups_needed = F.sum(greatest("size", lit(_MEMBER_TOKENS))) / (
        group_size * _MEMBER_TOKENS
    )
    return materialize_lookup(
        sets.groupBy("anchor")
        .agg(ceil(groups_needed).alias("parts"))
        .filter(col("parts") > 1)
    )


def _build_groups(sets: DataFrame, oversized_anchors: DataFrame) -> DataFrame:
    """Build the matrix: one row per ``group`` with its token ``union``, prefix tokens (``probes``) and ``members``.

    In a pair of groups, the one with the lower ``rank`` is the query side. Groups in one ``island`` share a rank.
    """
    group_id = xxhash64("anchor", "island", pmod(xxhash64("node"), "parts")).alias(
        "group"
    )
    members = collect_list(struct("node", "size", "copies", "probes", "shared")).alias(
        "members"
    )
    groups = (
        sets.join(oversized_anchors, "anchor", "left")
        .groupBy(group_id, "island")
        .agg(members)
    )
    prefixes = transform(
        "members", lambda member: F.slice(member["shared"], 1, member["probes"])
    )
    token_columns = {"union": col("members.shared"), "probes": prefixes}
    weight = (
        when(col("island").isNull(), size("members"))
        .otherwise(2**31 - 1)
        .alias("weight")
    )
    ranked = groups.withColumn(
        "rank", struct(weight, coalesce("island", "group").alias("name"))
    )
    return materialize_and_clean_shuffle(
        ranked.withColumns(
            {
                name: array_distinct(flatten(arrays))
                for name, arrays in token_columns.items()
            }
        )
    )


def _explode_probes(groups: DataFrame) -> DataFrame:
    return groups.select(explode("probes").alias("token"), "group", "rank")


def _largest_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Pair each query group (``home``) with the largest ``group`` sharing a prefix token, then drop self-pairs."""
    postings = _explode_probes(groups)
    with_max_rank = join_summary(
        postings,
        postings.groupBy("token").agg(F.max("rank").alias("largest")),
        ["token"],
    )
    pairs = with_max_rank.groupBy(col("group").alias("home")).agg(
        F.max("largest")["name"].alias("group")
    )
    return pairs.filter(col("home") != col("group"))


def _all_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Pair each query group (``home``) with every higher-ranked ``group`` sharing a prefix token.

    Pairs of equal rank are never generated, even as intermediate rows.
    """
    postings = _explode_probes(groups)
    query_postings = postings.toDF("token", "home", "home_rank")
    token_ranks = postings.select("token", "rank").distinct()
    higher_ranks = join_summary(
        query_postings, token_ranks, ["token"], "inner", col("home_rank") < col("rank")
    )
    return (
        higher_ranks.drop("home_rank")
        .join(_explode_probes(groups), ["token", "rank"])
        .select("home", "group")
        .distinct()
    )


def _verify_group_pairs(
    groups: DataFrame, candidate_pairs: DataFrame, percent: int
) -> DataFrame:
    """Find the links across ``candidate_pairs`` and within each group whose ``island`` is null."""
    targets = groups.select(
        "group",
        "island",
        "union",
        "members",
        array_min("members.size").alias("least_size"),
    )
    cross_pairs = candidate_pairs.join(
        groups.select("group", "members").toDF("home", "queries"), "home"
    ).join(targets, "group")
    self_pairs = targets.filter(col("island").isNull() & (size("members") > 1))
    pairs = cross_pairs.drop("home").unionByName(self_pairs, allowMissingColumns=True)
    return materialize_and_clean_shuffle(
        pairs.mapInArrow(
            partial(_compare_groups, percent=percent),
            "node long, root long, links long",
        )
    )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for pair in batch.to_struct_array():
            is_cross_pair = pair["queries"].is_valid
            queries = pair["queries" if is_cross_pair else "members"].values
            union = np.sort(pair["union"].values.to_numpy())
            queries, tokens = _filter_by_overlap(
                queries, union, pair["least_size"].as_py(), percent
            )
            if len(queries):
                target_links, query_links = _compute_links(
                    _decode_members(queries),
                    _decode_members(pair["members"].values),
                    tokens,
                    percent,
                )
                results += (
                    [target_links, query_links] if is_cross_pair else [target_links]
                )
        rows = np.concatenate(results, axis=1)
        yield pa.record_batch(list(rows[:, rows[2] > 0]), ["node", "root", "links"])


def _filter_by_overlap(
    queries: pa.Array, union: np.ndarray, min_size: int, percent: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``queries`` that overlap a group's sorted ``union`` enough to allow a link, and the common tokens."""
    query_sets = _decode_members(queries)
    set_indices, token_indices = _locate_tokens(query_sets, union)
    overlaps = np.bincount(set_indices, minlength=len(queries))
    is_candidate = 100 * overlaps >= percent * (
        query_sets.sizes + np.maximum(min_size, overlaps) - overlaps
    )
    return (
        queries.filter(is_candidate),
        union[
            np.bincount(token_indices[is_candidate[set_indices]], minlength=len(union))
            > 0
        ],
    )


def _compute_links(
    queries: _GroupMembers, targets: _GroupMembers, tokens: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes, roots and link counts for ``targets`` and for ``queries``, using exact bitmap intersections."""
    target_bitmaps = _build_bitmaps(targets, tokens)
    overlap_rows = [
        np.bitwise_count(target_bitmaps & bitmap).sum(axis=1, dtype=np.int64)
        for bitmap in _build_bitmaps(queries, tokens)
    ]
    overlaps = np.stack(overlap_rows)
    adjacency = 100 * overlaps >= percent * (
        queries.sizes[:, None] + targets.sizes - overlaps
    )
    query_roots, target_roots = _find_component_roots(
        adjacency, queries.nodes, targets.nodes
    )
    adjacency &= queries.nodes[:, None] != targets.nodes
    target_links = np.stack([targets.nodes, target_roots, queries.copies @ adjacency])
    return target_links, np.stack(
        [queries.nodes, query_roots, adjacency @ targets.copies]
    )


def _decode_members(sets: pa.StructArray) -> _GroupMembers:
    nodes, sizes, copies = (
        sets.field(name).to_numpy() for name in ("node", "size", "copies")
    )
    shared = sets.field("shared")
    return _GroupMembers(
        nodes,
        sizes,
        copies,
        parent_indices(np.diff(shared.offsets.to_numpy())),
        shared.flatten().to_numpy(),
    )


def _locate_tokens(
    sets: _GroupMembers, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and token index of each occurrence of ``tokens`` in ``sets``. ``tokens`` must be sorted."""
    token_indices = np.minimum(np.searchsorted(tokens, sets.tokens), len(tokens) - 1)
    is_present = tokens[token_indices] == sets.tokens
    return sets.owners[is_present], token_indices[is_present]


def _build_bitmaps(sets: _GroupMembers, tokens: np.ndarray) -> np.ndarray:
    set_indices, token_indices = _locate_tokens(sets, tokens)
    bitmaps = np.zeros((len(sets.nodes), len(tokens) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_indices * bitmaps.shape[1] + token_indices // 64,
        1 << (token_indices % 64).view(np.uint64),
    )
    return bitmaps


def _find_component_roots(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest node id connected to each row and column of ``adjacency`` by label propagation."""
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], col_labels).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, row_labels[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels
