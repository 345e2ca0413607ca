"""Exact Jaccard similarity self-join of documents on their word shingles, using :mod:`dewline.llm.token_groups`.

Shingle document frequencies are computed first. Shingles unique to one document cannot be in any intersection, so only
their count matters. A document with too many unique shingles cannot match any other and is pruned. Documents with the
same number of unique shingles and the same shared shingles match the same documents, so they are collapsed into one
equivalence class. This handles any number of exact duplicates, or of pages that differ only in a serial number.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dewline.llm.arrays import start_offsets, segment_sums
from dewline.llm.blocks import (
    BLOCK_WORDS,
    BlockWithReplies,
    count_keys,
    map_blocks_with_replies,
    build_word_blocks,
)
from dewline.llm.tables import (
    document_key,
    materialize_and_clean_shuffle,
    unwrap_row,
    wrap_row,
)
from dewline.llm.token_groups import GROUP_SIZE, all_links, connecting_links
from dewline.llm.words import HashedTokens, mix_bits, hash_shingles
from dewline.operators.components import connected_components
from dewline.scratch import materialize_lookup

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_PROFILE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "probes": pa.int32(),
        "probe_spread": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)


def find_similar_documents(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
    group_size: int = GROUP_SIZE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, plus ``n_links`` if ``count_links`` is set.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of shingles of ``shingle_words``
    words. A shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``min_percent`` percent, and ``component_id`` is the smallest id in the connected component. Shingles are compared
    by 64-bit hash. Components are exact with or without ``count_links``, but counting must also compare documents
    already known to be connected, which is quadratic in a large cluster of distinct near-duplicates.

    A text that is null or has no words is never linked. Each row is a separate document, so duplicate rows link to each
    other, while rows that only share an id do not. A component whose ids are all null has a null id.
    """
    find_links = partial(
        all_links if count_links else connecting_links, group_size=group_size
    )
    matches = _match_documents(
        docs, min_percent, shingle_words, find_links, block_words
    )
    result = matches.select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row with the smallest id per :func:`find_similar_documents` component. Null ids sort last."""
    linked = _match_documents(
        docs, min_percent, shingle_words, connecting_links, BLOCK_WORDS
    ).where(col("n_links") > 0)
    key_counts = linked.groupBy(
        "key", (col("key") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys = materialize_lookup(
        key_counts.where(~col("kept") | (col("count") > 1))
    )
    rows = docs.select(wrap_row(), document_key())
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    tied_keys = duplicate_keys.where("kept")
    if not tied_keys.isEmpty():
        ties = rows.join(tied_keys, "key", "left_semi").groupBy("key")
        deduplicated = deduplicated.unionByName(
            ties.agg(min_by("row", col("row").cast("string")).alias("row"))
        )
    return unwrap_row(deduplicated)


def _match_documents(
    docs: DataFrame,
    percent: int,
    width: int,
    find_links: Callable[[DataFrame, int], DataFrame],
    block_words: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and ``keeper`` (its component's canonical key)."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "min_percent must lie between 1 and 100, and shingle_words be at least 1"
        )
    profiles = _build_set_profiles(docs, percent, width, block_words)
    classes = materialize_and_clean_shuffle(
        profiles.where(col("anchor").isNotNull())
        .groupBy("fingerprint", "size", "anchor", "probes", "probe_spread")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min(struct(col("key.doc_id").isNull().alias("nameless"), "key")).alias(
                "first"
            ),
            first("shared", ignorenulls=True).alias("shared"),
        )
    )
    # Prefix filter: a class whose rarest shingles occur only in its own documents cannot match another class.
    links = find_links(classes.where(col("probe_spread") > col("copies")), percent)
    linked = materialize_lookup(_find_components(classes, links, percent))
    rows = profiles.select("key", "fingerprint", "size").join(
        linked, ["fingerprint", "size"], "left"
    )
    canonical_key = coalesce("keeper", "key")
    n_links = coalesce("n_links", lit(0))
    return rows.select("key", "size", canonical_key, n_links).toDF(
        "key", "n_shingles", "keeper", "n_links"
    )


def _build_set_profiles(
    docs: DataFrame, percent: int, width: int, block_words: int
) -> DataFrame:
    blocks = build_word_blocks(docs, document_key(), lit(0), block_words)
    doc_freqs = count_keys(
        blocks,
        keys_of=lambda words: _shingle_sets(words, width).hashes,
        answer=lambda shard: {"reply": shard.replies(shard.totals())},
        columns="reply binary",
        n_keys=blocks.agg(F.sum("n_words")).first()[0] or 0,
        block_words=block_words,
    )
    schema = (
        from_arrow_schema(_PROFILE_SCHEMA)
        .add("size", "long")
        .add("fingerprint", "binary")
    )
    schema.add("key", blocks.schema["labels"].dataType.elementType)
    profiles = map_blocks_with_replies(
        blocks,
        [doc_freqs],
        partial(_profile_block, percent=percent, width=width),
        schema,
    )
    return materialize_and_clean_shuffle(
        profiles.withColumn("node", monotonically_increasing_id())
    )


def _shingle_sets(words: HashedTokens, width: int) -> HashedTokens:
    """Return the distinct shingle hashes of each text, in ascending order."""
    hashes, counts = hash_shingles(words, width)
    starts = start_offsets(counts)
    for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
        hashes[start : start + count].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[starts[counts > 0]] = True
    return HashedTokens(
        hashes[is_first], segment_sums(is_first.astype(np.int64), counts)
    )


def _profile_block(block: BlockWithReplies, percent: int, width: int) -> pa.Table:
    """Compute the size of every shingle set, and profile the sets with enough shared shingles to have a match.

    The 128-bit fingerprint of a profiled set excludes its unique shingles. Other sets include them and stay distinct.
    """
    hashes, sizes = _shingle_sets(block.words, width)
    doc_freqs = block.look_up(hashes)
    n_probes = (
        segment_sums((doc_freqs > 1).astype(np.int64), sizes)
        - (sizes * percent + 99) // 100
        + 1
    )
    masked = hashes * ((doc_freqs > 1) | np.repeat(n_probes <= 0, sizes))
    fingerprints = [
        pair.tobytes()
        for pair in np.column_stack(
            [segment_sums(masked, sizes), segment_sums(mix_bits(masked), sizes)]
        )
    ]
    profiles = [{}] * len(sizes)
    cache = {}
    starts = start_offsets(sizes)
    for row in np.flatnonzero((sizes > 0) & (n_probes > 0)):
        span = slice(starts[row], starts[row] + sizes[row])
        key = (fingerprints[row], sizes[row])
        profiles[row] = cache.get(key) or _build_profile(
            hashes[span].view(np.int64), doc_freqs[span], n_probes[row]
        )
        cache[key] = profiles[row] | {"shared": None}
    table = pa.Table.from_pylist(profiles, _PROFILE_SCHEMA).append_column(
        "size", [sizes]
    )
    return table.append_column("fingerprint", [fingerprints]).append_column(
        "key", block.labels
    )


def _build_profile(hashes: np.ndarray, doc_freqs: np.ndarray, n_probes: int) -> dict:
    """Convert a shingle set to the input format of the token-group matrix.

    The ``anchor`` is the smallest hash among the shared shingles with roughly the median document frequency.
    Near-duplicates usually get the same anchor, because this excludes both their rare edits and the boilerplate they
    share with unrelated documents.
    """
    order = np.argsort(doc_freqs, kind="stable")[np.count_nonzero(doc_freqs == 1) :]
    hashes = hashes[order]
    doc_freqs = doc_freqs[order]
    median = doc_freqs[len(doc_freqs) // 2]
    anchor = hashes[(2 * doc_freqs >= median) & (doc_freqs <= 2 * median)].min()
    return {
        "anchor": anchor,
        "probes": n_probes,
        "probe_spread": doc_freqs[n_probes - 1],
        "shared": hashes,
    }


def _find_components(classes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Return ``keeper`` and ``n_links`` for each class with any links, keyed by ``fingerprint`` and ``size``."""
    n_shared = size("shared").cast("long")
    inner_links = when(
        100 * n_shared >= percent * (2 * col("size") - n_shared), col("copies") - 1
    ).otherwise(0)
    nodes = classes.select(
        "node", "fingerprint", "size", "first", inner_links.alias("inner_links")
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    columns = {
        "n_links": col("inner_links") + zeroifnull("links"),
        "component": coalesce("component", "node"),
    }
    nodes = materialize_and_clean_shuffle(
        nodes.withColumns(columns).where(col("n_links") > 0)
    )
    canonical_keys = nodes.groupBy("component").agg(
        F.min("first")["key"].alias("keeper")
    )
    return nodes.join(materialize_lookup(canonical_keys), "component").select(
        "fingerprint", "size", "keeper", "n_links"
    )
