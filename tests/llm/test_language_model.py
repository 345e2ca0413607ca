import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dewline.llm.language_model import (
    count_ngrams,
    fit_weights,
    score_from_counts,
    score_texts,
)
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns, words

START, END = object(), object()


class ReferenceModel:
    """In-memory reference implementation of the interpolated n-gram model."""

    def __init__(
        self, texts: list[str | None], order: int, vocabulary: int | None = None
    ):
        self.order = order
        self.ngrams = Counter(
            event[n:]
            for text in texts
            for event in self.events(text)
            for n in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.tokens = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]
        self.vocabulary = vocabulary or len(self.tokens)

    def events(self, text: str | None) -> list[tuple]:
        padded = [*[START] * (self.order - 1), *words(text), END]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, event: tuple, weights: list[np.ndarray]) -> float:
        interpolated = 1 / (self.vocabulary + 1)
        for n, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[event[-n:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                interpolated = (
                    weight * self.ngrams[event[-n:]] / context_count
                    + (1 - weight) * interpolated
                )
        return interpolated

    def score(self, text: str | None, weights: list[np.ndarray]) -> float:
        return sum(
            math.log10(self.probability(event, weights)) for event in self.events(text)
        )

    def row(self, text: str | None, weights: list[np.ndarray]) -> tuple:
        counts = [self.ngrams[event[-1:]] for event in self.events(text)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (self.vocabulary + 1)))
            for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            base_score,
            self.score(text, weights),
        )


def collect_scores(scores_df) -> np.ndarray:
    return np.array(
        sorted(
            scores_df.select(
                "n_tokens", "n_known", "train_tokens", "base_score", "score"
            ).collect()
        )
    )


@pytest.fixture(scope="module")
def chained() -> list[tuple[int, str]]:
    """Generate synthetic texts from a noisy second-order Markov chain."""
    rng, rows = random.Random(2), []
    for doc_id in range(300):
        token_ids = [rng.randrange(12), rng.randrange(12)]
        while rng.random() > 0.03:
            token_ids.append(
                (token_ids[-1] * 5 + token_ids[-2] ** 2) % 17
                if rng.random() < 0.7
                else int(400 ** rng.random())
            )
        rows.append((doc_id, " ".join(f"W{token_id}" for token_id in token_ids)))
    return rows


@pytest.fixture(scope="module")
def fitted(spark, chained):
    doc_id = col("doc_id")
    counts = count_ngrams(
        documents(spark, chained), doc_id % 5 != 1, doc_id % 5 == 2, block_words=300
    )
    return counts, fit_weights(counts)


def test_scores_match_reference_across_blocks_and_shards(chained, fitted):
    counts, weights = fitted
    assert counts.replies[2].select("shard").distinct().count() > 10
    reference = ReferenceModel([text for doc_id, text in chained if doc_id % 5 != 1], 3)
    for row in score_from_counts(counts, weights).collect():
        assert row.trained == (row.doc_id % 5 != 1)
        assert tuple(row)[2:7] == pytest.approx(
            reference.row(chained[row.doc_id][1], weights)
        )


def test_probabilities_sum_to_one(chained, fitted):
    reference = ReferenceModel([text for doc_id, text in chained if doc_id % 5 != 1], 3)
    for context in (
        (START, START),
        (START, "w3"),
        ("w1", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ):
        total = sum(
            reference.probability((*context, word), fitted[1])
            for word in [*reference.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_fitted_weights_maximise_validation_likelihood(chained, fitted, order):
    counts, weights = fitted
    reference = ReferenceModel(
        [text for doc_id, text in chained if doc_id % 5 not in (1, 2)],
        3,
        counts.training.vocabulary,
    )

    def log_likelihood(shift: float) -> float:
        perturbed_weights = [
            *weights[: order - 1],
            np.clip(weights[order - 1] + shift, 0.001, 0.999),
        ]
        return sum(
            reference.score(text, perturbed_weights)
            for doc_id, text in chained
            if doc_id % 5 == 2
        )

    assert log_likelihood(0) > max(log_likelihood(-0.08), log_likelihood(0.08))


def test_frequent_contexts_get_higher_weights_and_held_out_scores_beat_unigram_baseline(
    fitted,
):
    counts, weights = fitted
    assert weights[2][0] == 0 and weights[2][1] < weights[2][6]
    score, base_score = (
        score_from_counts(counts, weights)
        .filter("NOT trained")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.8 * base_score


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference(spark, order):
    rows = edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    counts = count_ngrams(docs, col("lang") == "en", col("source") == "news", order)
    weights = fit_weights(counts)
    reference = ReferenceModel(
        [text for _, text, lang, _ in rows if lang == "en"], order
    )
    expected = np.array(sorted(reference.row(row[1], weights) for row in rows))
    assert collect_scores(score_from_counts(counts, weights)) == pytest.approx(expected)


def test_empty_input_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), lit(True)).collect() == []
    assert collect_scores(
        score_texts(documents(spark, [(1, "a b")]), lit(False))
    ).tolist() == [[3, 0, 0, 0, 0]]
