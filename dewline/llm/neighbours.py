"""Exact nearest-neighbour search by inner product, using a block join of int8-quantised vectors.

Each query block is joined with each corpus block once. The product of their int8 codes estimates every score within a
known error bound. A pair remains a candidate if its upper bound reaches the k-th largest lower bound, and only
candidates are rescored in double precision. The bounds always hold, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from dewline.llm.arrays import cut, concat_ranges, start_offsets
from dewline.scratch import materialize

BLOCK_VALUES = 1 << 19

_TILE_CELLS = 1 << 19
_MERGE_FAN_IN = 64
# Maximum number of int8 products whose sum is still exact in float32, the fastest type for BLAS multiplication.
_EXACT_FLOAT32_TERMS = (1 << 24) // 127**2
# Margin added to the error bound for double-precision rounding, per dimension and relative to the vector's norm.
_ROUNDING_TOLERANCE = 2.0**-50

_BLOCK_SCHEMA = "dimension int, ids binary, originals binary, codes binary, scales binary, lengths binary, errors binary"
_TOP_K_SCHEMA = "query_block long, place long, query_id long, lane long, ids array<long>, scores array<double>"


class _QuantisedBlock(NamedTuple):
    """Vectors of the same dimension. Each equals scale * code plus a residual whose norm is bounded by its error."""

    ids: np.ndarray
    originals: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top ``k`` corpus rows by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Ranks start at 1 and ties are broken by ascending id.
    A query with fewer than ``k`` candidates returns all of them. Corpus rows with the query's id or a different
    dimension are excluded. Null ids and vectors that are null, empty, all zero or contain null or non-finite values
    are ignored. Neither input is deduplicated. ``block_values`` is the target number of vector components per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, num_query_buckets = _build_blocks(queries, block_values)
    corpus_blocks, num_corpus_buckets = _build_blocks(corpus, block_values)
    left = query_blocks.select(
        "dimension",
        struct("*").alias("queries"),
        _lane(num_query_buckets).alias("query_lane"),
    )
    right = corpus_blocks.select(
        "dimension",
        struct("*").alias("corpus"),
        _lane(num_corpus_buckets).alias("lane"),
    )
    left = left.withColumn("lane", _explode_indices(num_corpus_buckets))
    right = right.withColumn("query_lane", _explode_indices(num_query_buckets))
    top_k = left.join(
        right.hint("merge"), ["dimension", "query_lane", "lane"]
    ).mapInArrow(partial(_search_block_pairs, k=k), _TOP_K_SCHEMA)

    for _ in range(
        max(1, math.ceil(math.log2(num_corpus_buckets) / math.log2(_MERGE_FAN_IN)))
    ):
        merged_bucket = floor(col("lane") / _MERGE_FAN_IN).alias("lane")
        partial_results = collect_list(struct("ids", "scores")).alias("lists")
        grouped = top_k.groupBy("query_block", "place", "query_id", merged_bucket).agg(
            partial_results
        )
        top_k = grouped.mapInArrow(partial(_merge_top_k, k=k), _TOP_K_SCHEMA)
    ranked = top_k.select(
        "query_id", posexplode(arrays_zip("ids", "scores")).alias("place", "found")
    )
    columns = "query_id", col("place") + 1, "found.ids", "found.scores"
    return ranked.select(*columns).toDF("query_id", "rank", "vec_id", "score")


def _build_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors in ``df`` as quantised blocks, along with the approximate block count."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    num_blocks = math.ceil(
        (valid_vectors.agg(F.sum(size("embedding"))).first()[0] or 1) / block_values
    )
    blocks = valid_vectors.repartition(num_blocks).mapInArrow(
        partial(_encode_blocks, block_values=block_values), _BLOCK_SCHEMA
    )
    return (
        materialize(blocks.withColumn("block", monotonically_increasing_id())),
        num_blocks,
    )


def _lane(num_buckets: int) -> Column:
    return pmod(xxhash64("block"), lit(num_buckets))


def _explode_indices(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_values: int
) -> Iterator[pa.RecordBatch]:
    """Quantise a partition, which has been sized to hold about one block."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    dimensions = pc.list_value_length(table["embedding"])
    for dimension in pc.unique(dimensions).to_pylist():
        rows = table.filter(pc.equal(dimensions, dimension))
        ids = rows["vec_id"].to_numpy()
        vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(-1, dimension)
        for chunk in cut(np.full(len(ids), dimension), 2 * block_values):
            block = _quantise(ids[chunk], vectors[chunk])
            fields = {
                name: [values.tobytes()] for name, values in block._asdict().items()
            }
            yield pa.record_batch(
                {"dimension": pa.array([dimension], pa.int32()), **fields}
            )


def _quantise(ids: np.ndarray, vectors: np.ndarray) -> _QuantisedBlock:
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1)
    errors = (
        np.linalg.norm(scaled - codes, axis=1)
        + norms * vectors.shape[1] * _ROUNDING_TOLERANCE
    )
    return _QuantisedBlock(
        ids,
        vectors,
        codes.astype(np.int8),
        max_abs / 127,
        norms * (max_abs / 127),
        errors * (max_abs / 127),
    )


def _decode_block(block: pa.StructScalar) -> _QuantisedBlock:
    def read_field(name: str, dtype: type = np.float64) -> np.ndarray:
        return np.frombuffer(block[name].as_py(), dtype)

    shape = -1, block["dimension"].as_py()
    matrices = read_field("originals").reshape(shape), read_field(
        "codes", np.int8
    ).reshape(shape)
    return _QuantisedBlock(
        read_field("ids", np.int64),
        *matrices,
        read_field("scales"),
        read_field("lengths"),
        read_field("errors"),
    )


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield every query's sorted top ``k`` neighbours in the corpus block."""
    for batch in batches:
        for query_block, corpus_block, bucket in zip(
            batch["queries"], batch["corpus"], batch["lane"].to_pylist(), strict=True
        ):
            queries, corpus = _decode_block(query_block), _decode_block(corpus_block)
            exact_dtype = (
                np.float32
                if corpus.codes.shape[1] <= _EXACT_FLOAT32_TERMS
                else np.float64
            )
            corpus = corpus._replace(codes=corpus.codes.astype(exact_dtype))
            for chunk in cut(np.full(len(queries.ids), len(corpus.ids)), _TILE_CELLS):
                tile = _QuantisedBlock(*(values[chunk] for values in queries))
                counts, ids, scores = _top_k_in_tile(tile, corpus, k)
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                yield pa.record_batch(
                    {
                        "query_block": np.full(
                            len(counts), query_block["block"].as_py()
                        ),
                        "place": np.arange(chunk.start, chunk.stop),
                        "query_id": tile.ids,
                        "lane": np.full(len(counts), bucket),
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                        "scores": pa.ListArray.from_arrays(offsets, scores),
                    }
                )


def _top_k_in_tile(
    queries: _QuantisedBlock, corpus: _QuantisedBlock, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's neighbour count in ``corpus``, and the neighbours' ids and exact scores in rank order."""
    rows, columns = np.nonzero(_find_candidate_pairs(queries, corpus, k))
    scores = np.empty(len(rows))
    for chunk in cut(np.full(len(rows), corpus.codes.shape[1]), _TILE_CELLS):
        # Sum in index order so that identical vectors get identical scores regardless of their position in a block.
        scores[chunk] = np.cumsum(
            queries.originals[rows[chunk]] * corpus.originals[columns[chunk]], axis=1
        )[:, -1]
    ids = corpus.ids[columns]
    candidate_counts = np.bincount(rows, minlength=len(queries.ids))
    counts = np.minimum(candidate_counts, k)
    top_indices = np.lexsort((ids, -scores, rows))[
        concat_ranges(start_offsets(candidate_counts), counts)
    ]
    return counts, ids[top_indices], scores[top_indices]


def _find_candidate_pairs(
    queries: _QuantisedBlock, corpus: _QuantisedBlock, k: int
) -> np.ndarray:
    """Return a mask of the pairs that the int8 estimate cannot prune. By Cauchy-Schwarz, each residual contributes
    at most its norm times the other vector's norm. Bounds that overflow never prune a pair.
    """
    not_self = queries.ids[:, None] != corpus.ids
    if len(corpus.ids) <= k:
        return not_self
    estimates = (
        (queries.codes.astype(corpus.codes.dtype) @ corpus.codes.T)
        * queries.scales[:, None]
        * corpus.scales
    )
    error_bounds = np.outer(queries.errors, corpus.lengths) + np.outer(
        queries.lengths + queries.errors, corpus.errors
    )
    lower_bounds = np.where(
        not_self & np.isfinite(estimates), estimates - error_bounds, -np.inf
    )
    return not_self & ~(
        estimates + error_bounds < np.partition(lower_bounds, -k, axis=1)[:, [-k]]
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Heap-merge the sorted ``lists`` in each row and keep the top ``k``."""
    for batch in batches:
        ids, scores = [], []
        for partial_results in batch["lists"]:
            runs = (
                zip(run["ids"], run["scores"], strict=True)
                for run in partial_results.as_py()
            )
            top_k = list(
                islice(
                    heapq.merge(
                        *runs, key=lambda neighbour: (-neighbour[1], neighbour[0])
                    ),
                    k,
                )
            )
            ids.append([vec_id for vec_id, _ in top_k])
            scores.append([score for _, score in top_k])
        merged = batch.drop_columns("lists").append_column(
            "ids", pa.array(ids, pa.list_(pa.int64()))
        )
        yield merged.append_column("scores", pa.array(scores, pa.list_(pa.float64())))
