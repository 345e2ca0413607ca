"""Count the sets that overlap each set, without enumerating pairs.

Related sets are partitioned into blocks of bounded size. Each task builds an inverted index of one block, mapping each
element to a bitmap of the sets that contain it. Each probe set combines the bitmaps of its elements into a bitmap of
matching sets. The task emits one count and one spanning forest edge per set.
"""

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, greatest, lit, pmod, sequence, xxhash64

from dewline.operators.groups import join_summary, last_rows_per_key
from dewline.scratch import materialize

SETS_PER_BLOCK = 4096

# Nominal elements per set: a block fits ``sets_per_block`` sets of this size, or fewer larger ones.
_SET_ELEMENTS = 256

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_overlapping_sets(
    sets: DataFrame, min_shared: int, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return ``(name, root, partners)`` overlap counts for ``sets`` given as distinct ``(name, weight, element)`` rows.

    Summing ``partners`` for a set gives the total weight of all sets, including itself, that share at least
    ``min_shared`` elements with it. The ``(name, root)`` edges have the same connected components as the overlap graph.
    """
    element_stats = sets.groupBy("element").agg(
        F.count("*").alias("holders"), F.min("name").alias("source")
    )
    sets_with_stats = materialize(join_summary(sets, element_stats, ["element"]))
    # Prefix filtering: matching sets must also share an element outside their ``min_shared - 1`` most frequent ones.
    # Skipping those keeps an element found in every set from generating probes.
    suffixes = last_rows_per_key(
        sets_with_stats, ["name"], ["holders", "element"], min_shared - 1
    )
    prefixes = join_summary(sets_with_stats, suffixes, ["name", "element"], "left_anti")

    blocks_needed = ceil(F.sum("load") / (sets_per_block * _SET_ELEMENTS))
    block_assignments = _assign_blocks(prefixes, blocks_needed)
    element_blocks = (
        join_summary(prefixes, block_assignments, ["name"], "inner")
        .select("element", "block")
        .distinct()
    )
    probes = (
        join_summary(prefixes, element_blocks, ["element"], "inner")
        .select("name", "block")
        .distinct()
    )
    probes = materialize(
        join_summary(probes, block_assignments.drop("block"), ["name"])
    )
    # Mitigate skew by salting the probe side and replicating each block once per block-sized batch of probes.
    replica_counts = probes.groupBy("block").agg(blocks_needed.alias("copies"))
    probe_side = join_summary(probes, replica_counts, ["block"]).withColumn(
        "copy", pmod(xxhash64("name"), "copies") + 1
    )
    build_side = join_summary(block_assignments, replica_counts, ["block"]).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    columns = ["name", "block", "copy", "weight", "element"]
    probe_side, build_side = (
        join_summary(materialize(side), sets, ["name"], "inner")
        .select(columns)
        .toDF(*columns)
        .groupBy("block", "copy")
        for side in (probe_side, build_side)
    )
    return probe_side.cogroup(build_side).applyInArrow(
        lambda probe_table, build_table: _probe_block(
            probe_table, build_table, min_shared
        ),
        "name string, root string, partners long",
    )


def _assign_blocks(prefixes: DataFrame, blocks_needed: Column) -> DataFrame:
    """Compute the ``block`` and ``load`` of each set, co-locating sets with the same ``source`` if they fit."""
    load = greatest(F.count("*"), lit(_SET_ELEMENTS)).alias("load")
    sets = materialize(
        prefixes.groupBy("name").agg(F.min("source").alias("source"), load)
    )
    num_blocks = sets.agg(blocks_needed).first()[0] or 1
    sets = join_summary(
        sets, sets.groupBy("source").agg(blocks_needed.alias("parts")), ["source"]
    )
    block_id = (
        pmod(xxhash64("source"), lit(num_blocks)) + pmod(xxhash64("name"), "parts")
    ) % num_blocks
    return materialize(sets.select("name", "load", block_id.alias("block")))


def _probe_block(
    probe_table: pa.Table, build_table: pa.Table, min_shared: int
) -> pa.Table:
    build_sets = _as_sets(build_table)
    element_bitmaps = defaultdict(int)
    weight_bitmaps = defaultdict(int)
    for index, (_, weight, elements) in enumerate(build_sets):
        weight_bitmaps[weight] |= 1 << index
        for element in elements:
            element_bitmaps[element] |= 1 << index

    union_find, rows = _UnionFind(len(build_sets)), []
    for name, _, elements in _as_sets(probe_table):
        # Entry n is a bitmap of the build-side sets that contain at least n of the elements seen so far.
        overlap_bitmaps = [-1] + [0] * min_shared
        for element_bitmap in filter(None, map(element_bitmaps.get, elements)):
            for count in range(min_shared, 0, -1):
                overlap_bitmaps[count] |= overlap_bitmaps[count - 1] & element_bitmap
        if matches := overlap_bitmaps[-1]:
            total_weight = sum(
                weight * (matches & bitmap).bit_count()
                for weight, bitmap in weight_bitmaps.items()
            )
            rows.append(
                (name, build_sets[union_find.connect(matches)][0], total_weight)
            )
    rows += [
        (build_sets[index][0], build_sets[parent][0], 0)
        for index, parent in enumerate(union_find.parents)
        if index != parent
    ]
    schema = pa.struct(
        {"name": pa.string(), "root": pa.string(), "partners": pa.int64()}
    )
    return pa.Table.from_struct_array(pa.array(rows, schema))


def _as_sets(table: pa.Table) -> list[tuple[str, int, list]]:
    sets = table.group_by(["name", "weight"], use_threads=False).aggregate(
        [("element", "list")]
    )
    return list(
        zip(
            *(
                sets[col_name].to_pylist()
                for col_name in ("name", "weight", "element_list")
            ),
            strict=True,
        )
    )


class _UnionFind:
    """Union-find with a member bitmap per root, so that a union of already connected nodes takes one step."""

    def __init__(self, size: int):
        self.parents = list(range(size))
        self._trees = {node: 1 << node for node in range(size)}

    def connect(self, node_bitmap: int) -> int:
        """Merge the trees of all nodes in ``node_bitmap`` and return their root."""
        root = self._root(node_bitmap.bit_length() - 1)
        while node_bitmap := node_bitmap & ~self._trees[root]:
            other_root = self._root(node_bitmap.bit_length() - 1)
            self.parents[other_root] = root
            self._trees[root] |= self._trees.pop(other_root)
        return root

    def _root(self, node: int) -> int:
        while self.parents[node] != node:
            self.parents[node] = self.parents[self.parents[node]]
            node = self.parents[node]
        return node
