"""Detect benchmark contamination in training texts using per-passage BM25 retrieval and an n-gram overlap check.

The index is shipped to the executors, so each text is checked map-side. Passages overlap by half and items are indexed
in chunks of at most half a passage, so wherever an item is quoted, each chunk is fully contained in some passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from dewline.functions.columns import ColumnOrName, column
from dewline.llm.arrays import parent_indices, concat_ranges, start_offsets
from dewline.llm.bm25 import BlockMaxIndex
from dewline.llm.tables import (
    document_key,
    unwrap_row,
    limit_arrow_batch_size,
    join_findings,
    wrap_row,
)
from dewline.llm.words import (
    HashedTokens,
    normalize_text,
    hash_shingles,
    split_words,
    text_slices,
)
from dewline.scratch import materialize

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a text contains a benchmark item. Matching ignores case and punctuation.

    A passage of ``passage_words`` words retrieves an item if its BM25 score for one of the item's chunks is at least
    ``min_score`` times that chunk's score against itself. The *overlap* of a question or answer is the fraction of its
    words covered by n-grams of ``run_words`` words that also occur near that passage. A question or answer shorter than
    that must match in full. Items without an answer are matched on the question alone. Items with fewer than
    ``run_words`` words in total are indistinguishable from chance matches and are never reported. A benchmark larger
    than ``index_bytes`` is searched in multiple passes, with one index per pass.
    """

    passage_words: int = 96
    min_score: float = 0.5
    run_words: int = 5
    min_question_overlap: float = 0.6
    min_answer_overlap: float = 0.6
    index_bytes: int = 16 << 20


DEFAULT_RULES = LeakRules()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: ColumnOrName = "text",
    answer: ColumnOrName | None = None,
    rules: LeakRules = DEFAULT_RULES,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark ``items`` found anywhere in each ``text``, sorted by ``item_id``.

    Each leak has the ``item_id``, its ``question_overlap`` and ``answer_overlap`` (null if that field has no words),
    and the ``score`` and starting ``word`` offset of the best-matching passage. All rows are returned, including
    duplicates. Null texts are treated as empty, duplicate items are reported once, and an existing ``leaks`` column is
    overwritten.
    """
    return unwrap_row(
        _search_documents(docs, items, question, answer, rules), leaks=col("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    question: ColumnOrName = "text",
    answer: ColumnOrName | None = None,
    rules: LeakRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_leaks` reports no leaks."""
    return unwrap_row(
        _search_documents(docs, items, question, answer, rules).where(
            size("leaks") == 0
        )
    )


def _search_documents(
    docs: DataFrame,
    items: DataFrame,
    question: ColumnOrName,
    answer: ColumnOrName | None,
    rules: LeakRules,
) -> DataFrame:
    """Return each document as ``row`` with its ``leaks``. Only results from passes before the last need a join."""
    fields = _sanitize_utf8(question).alias("question"), _sanitize_utf8(
        lit("") if answer is None else answer
    ).alias("answer")
    items = materialize(items.select("item_id", *fields).distinct())
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 8)).first()[
            0
        ]
        or 1
    )
    passes = math.ceil(total_bytes / rules.index_bytes)

    limit_arrow_batch_size(docs.sparkSession)
    metrics_schema = StructType.fromDDL(
        "question_overlap double, answer_overlap double, score double, word long"
    )
    leaks_type = ArrayType(
        StructType([items.schema["item_id"], *metrics_schema])
    ).toNullable()

    def search(pass_index: int, text: ColumnOrName) -> Column:
        pass_items = items.where(
            pmod(xxhash64(*items.columns), lit(passes)) == pass_index
        ).toArrow()
        return _detect_leaks(
            _sanitize_utf8(text), _BenchmarkIndex(pass_items, rules), leaks_type
        )

    rows = docs.select(wrap_row())
    earlier_leaks = array().cast(leaks_type)
    if passes > 1:
        leak_dfs = (
            docs.select(document_key(), explode(search(n, "text")).alias("leak"))
            for n in range(passes - 1)
        )
        leaks_by_key = reduce(DataFrame.union, map(materialize, leak_dfs)).groupBy(
            "key"
        )
        rows = join_findings(
            docs, leaks_by_key.agg(collect_set("leak").alias("earlier"))
        )
        earlier_leaks = coalesce("earlier", earlier_leaks)
    last_pass_leaks = search(passes - 1, col("row.text"))
    return rows.select(
        "row", sort_array(array_union(earlier_leaks, last_pass_leaks)).alias("leaks")
    )


def _sanitize_utf8(text: ColumnOrName) -> Column:
    return make_valid_utf8(coalesce(column(text), lit("")))


def _tokenize(texts: pa.Array) -> HashedTokens:
    return split_words(normalize_text(texts, _WORD_CHARACTERS))


class _BenchmarkIndex:
    """A BM25 index over chunks of benchmark items. Each item is tokenized as its question followed by its answer."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        items = items.sort_by([("question", "ascending"), ("answer", "ascending")])
        self._rules = rules
        self._stride = rules.passage_words // 2
        self._ids = items["item_id"].to_pylist()
        qa_pairs = zip(
            items["question"].to_pylist(), items["answer"].to_pylist(), strict=True
        )
        self._hashes, counts = _tokenize(
            pa.array([field for pair in qa_pairs for field in pair], pa.string())
        )
        self._edges = np.append(0, np.cumsum(counts))

        lengths = counts[::2] + counts[1::2]
        n_chunks = np.where(lengths >= rules.run_words, -(-lengths // self._stride), 0)
        self._owners = parent_indices(n_chunks)
        widths = np.minimum(lengths, self._stride)[self._owners]
        offsets = np.minimum(
            concat_ranges(0, n_chunks) * self._stride, lengths[self._owners] - widths
        )
        entries = HashedTokens(
            self._hashes[
                concat_ranges(self._edges[2 * self._owners] + offsets, widths)
            ],
            widths,
        )
        self._index = BlockMaxIndex(entries) if len(widths) else None

    def leaks(self, texts: pa.Array, dictionary: pd.Index) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        words = _tokenize(texts)
        starts = start_offsets(words.counts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for score, row, offset, item in sorted(
            self._retrieve(words, dictionary), key=lambda hit: -round(hit[0], 9)
        ):
            if item not in best_matches[row]:
                overlaps = self._verify(
                    item,
                    words.hashes[starts[row] : starts[row] + words.counts[row]],
                    offset,
                )
                if overlaps:
                    best_matches[row][item] = (
                        self._ids[item],
                        *overlaps,
                        score,
                        offset,
                    )
        return [list(matches.values()) for matches in best_matches]

    @property
    def searchable(self) -> bool:
        """Whether any item is long enough to be indexed."""
        return self._index is not None

    def dictionary(self) -> pd.Index:
        """Build the term dictionary, which maps word hashes to term ids."""
        return pd.Index(self._index.terms)

    def _retrieve(
        self, words: HashedTokens, dictionary: pd.Index
    ) -> Iterator[tuple[float, int, int, int]]:
        """Query the index with each passage and yield hits as (score, text index, passage word offset, item index)."""
        n_passages = np.maximum(-(-words.counts // self._stride) - 1, 1)
        rows = parent_indices(n_passages)
        offsets = concat_ranges(0, n_passages) * self._stride
        lengths = np.minimum(words.counts[rows] - offsets, 2 * self._stride)
        terms = dictionary.get_indexer(words.hashes)[
            concat_ranges(start_offsets(words.counts)[rows] + offsets, lengths)
        ]
        pairs = np.sort((parent_indices(lengths) << 32 | terms)[terms >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        counts = np.bincount(pairs >> 32, minlength=len(rows))
        for passage, chunk, score in self._index.search(
            pairs & 0xFFFFFFFF, counts, self._rules.min_score
        ):
            yield score, int(rows[passage]), int(offsets[passage]), int(
                self._owners[chunk]
            )

    def _verify(
        self, item: int, text: np.ndarray, offset: int
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlaps around the passage at ``offset``, or None if either is too low."""
        rules, (start, answer_start, stop) = (
            self._rules,
            self._edges[2 * item : 2 * item + 3],
        )
        window = text[
            max(offset - (stop - start), 0) : offset
            + rules.passage_words
            + stop
            - start
        ]
        question = _overlap_ratio(
            self._hashes[start:answer_start], window, rules.run_words
        )
        answer = _overlap_ratio(
            self._hashes[answer_start:stop], window, rules.run_words
        )
        checks = (question, rules.min_question_overlap), (
            answer,
            rules.min_answer_overlap,
        )
        return (
            (question, answer)
            if all(overlap is None or overlap >= minimum for overlap, minimum in checks)
            else None
        )


def _overlap_ratio(
    field: np.ndarray, text: np.ndarray, ngram_size: int
) -> float | None:
    if not len(field):
        return None
    width = min(ngram_size, len(field))
    ngrams, (split, _) = hash_shingles(
        HashedTokens(np.concatenate([field, text]), np.array([len(field), len(text)])),
        width,
    )
    return np.count_nonzero(
        np.convolve(np.isin(ngrams[:split], ngrams[split:]), np.ones(width))
    ) / len(field)


def _detect_leaks(
    text: Column, benchmark: _BenchmarkIndex, leaks_type: ArrayType
) -> Column:
    arrow_type = to_arrow_type(leaks_type)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dictionary = benchmark.dictionary()
        for texts in batches:
            results = [
                leaks
                for rows in text_slices(texts)
                for leaks in benchmark.leaks(texts[rows], dictionary)
            ]
            yield pa.array(results, arrow_type)

    return (
        arrow_udf(search, leaks_type)(text)
        if benchmark.searchable
        else array().cast(leaks_type)
    )
