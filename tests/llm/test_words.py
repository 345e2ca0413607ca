import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.arrays import cut, segment_sums
from dewline.llm.words import hash_shingles, split_words
from tests.llm.corpora import words

PROPERTY_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(st.none() | st.text("aab\0é😀 \t\n\x0b\x1c", max_size=40), max_size=8)


def is_one_to_one(values: list, hashes: np.ndarray) -> bool:
    return (
        len(set(values))
        == len(set(hashes.tolist()))
        == len(set(zip(values, hashes.tolist(), strict=True)))
    )


@PROPERTY_SETTINGS
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_word_hashes_are_consistent_and_collision_free(texts, arrow_type):
    hashes, counts = split_words(pa.array(["sliced off", *texts], arrow_type)[1:])
    assert counts.tolist() == [len(words(text)) for text in texts]
    assert is_one_to_one([word for text in texts for word in words(text)], hashes)


@PROPERTY_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_consistent_and_collision_free(texts, width):
    shingles_per_text = [
        [
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        ]
        for tokens in map(words, texts)
    ]
    hashes, counts = hash_shingles(split_words(pa.array(texts, pa.string())), width)
    assert counts.tolist() == [len(shingles) for shingles in shingles_per_text]
    assert is_one_to_one(
        [shingle for shingles in shingles_per_text for shingle in shingles], hashes
    )


def test_long_word_hashes_depend_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    texts = [
        first + second,
        second + first,
        first + first,
        first,
        first + "\0",
        first * 9,
        first * 8 + second,
    ]
    assert len(set(split_words(pa.array(texts)).hashes.tolist())) == len(texts)


@PROPERTY_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=20), st.integers(1, 12))
def test_slices_cover_input_with_bounded_weight(weights, limit):
    counts = np.array(weights, np.int64)
    batches = [weights[batch_slice] for batch_slice in cut(counts, limit)]
    assert [weight for batch in batches for weight in batch] == weights
    assert all(batch and sum(batch[:-1]) < limit for batch in batches)
    assert segment_sums(np.ones(sum(weights), np.int64), counts).tolist() == weights
