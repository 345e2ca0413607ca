"""A BM25 inverted index that finds all entries above a threshold using block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's score against itself, so one threshold works for long and short entries. Blocks
are ranges of entry ids shared by all posting lists, which allows the per-term and per-block upper bounds to be summed
for thousands of queries at once. Cursors only scan the blocks that neither bound prunes.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from dewline.llm.arrays import (
    cut,
    parent_indices,
    concat_ranges,
    start_offsets,
    segment_sums,
)
from dewline.llm.words import HashedTokens

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

_CELLS_PER_BATCH = 1 << 18


class BlockMaxIndex:
    """An inverted index with postings sorted by term and entry. A *cell* holds one term's postings in one block."""

    def __init__(self, entries: HashedTokens, block_entries: int = BLOCK_ENTRIES):
        """Build the index. ``entries`` must be non-empty, and every entry must contain at least one word."""
        n_entries = len(entries.counts)
        self.terms, term_ids = np.unique(entries.hashes, return_inverse=True)
        postings, term_freqs = np.unique(
            term_ids * n_entries + parent_indices(entries.counts), return_counts=True
        )
        terms, self._entries = np.divmod(postings, n_entries)

        doc_freqs = np.bincount(terms)
        idf = np.log1p((n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = K1 * (1 - B + B * entries.counts / entries.counts.mean())
        scores = (
            idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[self._entries])
        )
        self._impacts = scores / np.bincount(self._entries, scores)[self._entries]
        self._term_maxima = np.maximum.reduceat(self._impacts, start_offsets(doc_freqs))

        self._n_blocks = -(-n_entries // block_entries)
        cells, starts = np.unique(
            terms * self._n_blocks + self._entries // block_entries, return_index=True
        )
        self._cell_blocks, self._cell_maxima = (
            cells % self._n_blocks,
            np.maximum.reduceat(self._impacts, starts),
        )
        self._cell_starts = np.append(starts, len(postings))
        self._term_cells = np.bincount(cells // self._n_blocks)
        self._term_starts = start_offsets(self._term_cells)

    def search(
        self, terms: np.ndarray, counts: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` with a score of at least ``threshold``, which must be positive.

        ``terms`` holds the concatenated queries. Query ``i`` has ``counts[i]`` distinct indices into :attr:`terms`.
        """
        is_viable = segment_sums(self._term_maxima[terms], counts) >= threshold
        queries = np.flatnonzero(is_viable)
        terms = terms[np.repeat(is_viable, counts)]
        counts = counts[is_viable]
        offsets = np.append(0, np.cumsum(counts))
        for batch in cut(
            segment_sums(self._term_cells[terms], counts) + self._n_blocks,
            _CELLS_PER_BATCH,
        ):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            for query, cells in self._open_blocks(
                batch_terms, counts[batch], threshold
            ):
                for entry, score in self._wand(cells, threshold):
                    yield int(queries[batch.start + query]), entry, score

    def _open_blocks(
        self, terms: np.ndarray, counts: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return ``(query, cells)`` for each query and block whose block maxima sum to at least ``threshold``."""
        n_cells = self._term_cells[terms]
        cells = concat_ranges(self._term_starts[terms], n_cells)
        keys = (
            np.repeat(
                np.arange(len(counts)) * self._n_blocks, segment_sums(n_cells, counts)
            )
            + self._cell_blocks[cells]
        )
        selected = np.flatnonzero(
            (np.bincount(keys, self._cell_maxima[cells]) >= threshold)[keys]
        )
        selected = selected[np.argsort(keys[selected], kind="stable")]
        candidate_keys, starts = np.unique(keys[selected], return_index=True)
        return zip(
            (candidate_keys // self._n_blocks).tolist(),
            np.split(cells[selected], starts)[1:],
            strict=True,
        )

    def _wand(self, cells: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first entry whose cumulative upper bound reaches ``threshold``."""
        entries = memoryview(self._entries)
        impacts = memoryview(self._impacts)
        starts = self._cell_starts[cells]
        stops = self._cell_starts[cells + 1]
        columns = self._entries[starts], starts, stops, self._cell_maxima[cells]
        cursors = sorted(zip(*(column.tolist() for column in columns), strict=True))
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            if cursors[0][0] == pivot:
                score = sum(
                    impacts[pos] for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            advanced = (
                (bisect_left(entries, pivot, pos, stop), stop, maximum)
                for _, pos, stop, maximum in cursors
            )
            cursors = sorted(
                (entries[pos], pos, stop, maximum)
                for pos, stop, maximum in advanced
                if pos < stop
            )


def _find_pivot(
    cursors: list[tuple[int, int, int, float]], threshold: float
) -> int | None:
    upper_bound = 0.0
    for entry, _, _, maximum in cursors:
        upper_bound += maximum
        if upper_bound >= threshold:
            return entry
    return None
