"""Vectorized tokenization and 64-bit hashing of words and n-grams for Arrow string arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import cut, concat_ranges, start_offsets

# Target bytes of text a task processes at once, regardless of Spark's batch size. Individual texts are never split.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class HashedTokens(NamedTuple):
    """Concatenated token hashes for a batch of texts, with the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix_bits(prefix_hashes * _GOLDEN + next_values)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about :data:`SLICE_BYTES` each, without splitting any text."""
    return cut(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def normalize_text(texts: pa.Array, allowed_chars: str) -> pa.Array:
    """Lowercase ``texts`` and replace each run of characters outside the regex class ``allowed_chars`` with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{allowed_chars} ]+", " "
    )


def split_words(texts: pa.Array) -> HashedTokens:
    """Split each text on ASCII whitespace and hash the tokens. Null texts yield no tokens."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    return HashedTokens(
        hash_spans(data, starts, stops - starts),
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_shingles(words: HashedTokens, width: int) -> HashedTokens:
    """Hash each text's ``width``-word shingles in order. Shorter texts yield one shingle; empty texts yield none."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = start_offsets(lengths)
    total = lengths.sum()
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    rolling_hashes = padded[:total]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * _GOLDEN + padded[step : total + step]
    counts = np.maximum(lengths - width + 1, 0)
    return HashedTokens(mix_bits(rolling_hashes[concat_ranges(starts, counts)]), counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks, mixing each chunk with its distance from the end of the span."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        extend_hashes(remaining_bytes, chunks), start_offsets(chunk_counts)
    )
