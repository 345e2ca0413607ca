"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from a uniform distribution, each order interpolates its maximum-likelihood estimate with the order below:

    p(word | context) = weight * count(context, word) / count(context) + (1 - weight) * p(word | shorter context)

Contexts are grouped by count into power-of-two buckets that share a weight, and unseen contexts have weight 0. To fit
the weights, a fraction of the training texts is held out from the counts, and expectation-maximisation (EM) maximises
their likelihood, one order at a time. Scoring then uses the counts of all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from dewline.functions.columns import is_true
from dewline.llm.arrays import start_offsets, segment_sums
from dewline.llm.blocks import (
    BLOCK_WORDS,
    BlockWithReplies,
    Shard,
    count_keys,
    map_blocks_with_replies,
    build_word_blocks,
)
from dewline.llm.words import HashedTokens, extend_hashes

ORDER = 3
HOLDOUT_ONE_IN = 10

_UNTRAINED, _RETAINED, _DELETED = range(3)
_END_TOKEN = 0
_NUM_BUCKETS = 65
# Held-out tokens are binned by bucket and by the likelihood ratio of the higher to the lower order, in steps of 2%.
_STEPS_PER_BIT = 32
_MIN_RATIO = 2.0**-64
_EM_ITERATIONS = 1000
_EM_TOLERANCE = 1e-7
_REPLY_SCHEMA = "reply binary, retained binary, distinct_keys long"
_SCORE_SCHEMA = (
    "trained boolean, n_tokens long, n_known long, base_score double, score double"
)


class CorpusTotals(NamedTuple):
    """Text and token totals for the counted texts, and the vocabulary size of the full training set."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramCounts:
    """A corpus split into blocks, with the training counts of each block's n-grams for every order."""

    blocks: DataFrame
    replies: list[DataFrame]
    training: CorpusTotals
    retained: CorpusTotals


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = ORDER,
    holdout_one_in: int = HOLDOUT_ONE_IN,
) -> DataFrame:
    """Fit a model on the rows where ``train`` is true and score all rows. See :func:`score_from_counts`."""
    counts = count_ngrams(
        docs, train, pmod(xxhash64("doc_id"), lit(holdout_one_in)) == 0, order
    )
    return score_from_counts(counts, fit_weights(counts))


def count_ngrams(
    docs: DataFrame,
    train: Column,
    held_out: Column,
    order: int = ORDER,
    block_words: int = BLOCK_WORDS,
) -> NgramCounts:
    """Count all n-grams up to ``order`` in the ``train`` rows, both with and without the ``held_out`` subset.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text has
    only the end token. Duplicate rows are counted each time, and null conditions are treated as false. N-grams are
    identified by 64-bit hashes. Orders are counted sequentially, so only one shuffle is on disk at a time.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    split = (
        when(~is_true(train), _UNTRAINED).when(held_out, _DELETED).otherwise(_RETAINED)
    )
    blocks_df = build_word_blocks(docs, col("doc_id"), split, block_words)
    text_counts, token_counts = [0, 0, 0], [0, 0, 0]
    for split_id, n_texts, n_words in (
        blocks_df.groupBy("part").agg(F.sum("n_texts"), F.sum("n_words")).collect()
    ):
        text_counts[split_id], token_counts[split_id] = n_texts, n_texts + n_words

    replies = [
        count_keys(
            blocks_df,
            partial(_hash_ngrams, order=n),
            _build_count_replies,
            _REPLY_SCHEMA,
            sum(token_counts),
            block_words,
        )
        for n in range(1, order + 1)
    ]
    vocab_size = replies[0].agg(F.sum("distinct_keys")).first()[0] or 0
    train_totals = CorpusTotals(
        text_counts[_RETAINED] + text_counts[_DELETED],
        token_counts[_RETAINED] + token_counts[_DELETED],
        vocab_size,
    )
    return NgramCounts(
        blocks_df,
        replies,
        train_totals,
        CorpusTotals(text_counts[_RETAINED], token_counts[_RETAINED], vocab_size),
    )


def fit_weights(counts: NgramCounts) -> list[np.ndarray]:
    """Fit the interpolation weights for each order, indexed by the bit length of the context count.

    All held-out tokens are used, aggregated into a histogram of at most 65 x 4,097 bins. A bucket with no held-out
    tokens inherits the weight of the previous bucket, or defaults to 0.5.
    """
    held_out_df = counts.blocks.filter(col("part") == _DELETED)
    retained_replies = [
        df.withColumn("reply", col("retained")).dropna(subset="reply")
        for df in counts.replies
    ]
    weights: list[np.ndarray] = []
    for order in range(1, len(retained_replies) + 1):
        build_histogram = partial(
            _held_out_counts, totals=counts.retained, lower=list(weights)
        )
        histograms_df = map_blocks_with_replies(
            held_out_df,
            retained_replies[:order],
            build_histogram,
            "cell long, tokens long",
        )
        histogram = histograms_df.groupBy("cell").sum("tokens").toArrow()
        ratio_bins, buckets = np.divmod(histogram[0].to_numpy(), _NUM_BUCKETS)
        weights.append(
            _maximise_likelihood(
                buckets, np.exp2(ratio_bins / _STEPS_PER_BIT), histogram[1].to_numpy()
            )
        )
    return weights


def score_from_counts(counts: NgramCounts, weights: list[np.ndarray]) -> DataFrame:
    """Return one row per input row, with its ``doc_id``, whether it was in the training set (``trained``), and:

    - ``n_tokens`` and ``n_known``: its total and in-vocabulary token counts;
    - ``train_tokens``: the token count of the full training set;
    - ``score``: the log10 probability of the text, which is always finite;
    - ``perplexity``: the per-token perplexity;
    - ``base_score``: the log10 probability under a baseline unigram model with add-0.5 smoothing.

    A training text is scored with counts that include it, so only compare rows with the same ``trained`` value.
    """
    schema = StructType.fromDDL(_SCORE_SCHEMA).add(
        "doc_id", counts.blocks.schema["labels"].dataType.elementType
    )
    score_block = partial(_score_block, totals=counts.training, weights=weights)
    scores_df = map_blocks_with_replies(
        counts.blocks, counts.replies, score_block, schema
    )
    train_tokens = lit(counts.training.tokens).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores_df.select(
        "doc_id",
        "trained",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def _hash_ngrams(words: HashedTokens, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, padding the start of each text with non-word sentinels."""
    ngrams = tokens = np.insert(words.hashes, np.cumsum(words.counts), _END_TOKEN)
    for n in range(1, order):
        ngrams = extend_hashes(_lag_values(ngrams, words, at_start=n), tokens)
    return ngrams


def _lag_values(values: np.ndarray, words: HashedTokens, at_start: int) -> np.ndarray:
    """Lag ``values`` by one token within each text, filling the first position with ``at_start``."""
    shifted = np.roll(values, 1)
    shifted[start_offsets(words.counts + 1)] = at_start
    return shifted


def _build_count_replies(shard: Shard) -> dict[str, pa.Array]:
    """Build replies with the training counts for every block, plus the retained counts for held-out blocks."""
    totals = shard.totals([_RETAINED, _DELETED])
    train_replies = shard.replies(totals, [_UNTRAINED, _RETAINED, _DELETED])
    retained_replies = shard.replies(shard.totals([_RETAINED]), [_DELETED])
    distinct_key_counts = pa.array(
        [np.count_nonzero(totals), *[0] * (len(train_replies) - 1)], pa.int64()
    )
    return {
        "reply": train_replies,
        "retained": retained_replies,
        "distinct_keys": distinct_key_counts,
    }


def _counts(block: BlockWithReplies, order: int) -> list[np.ndarray]:
    return [
        block.look_up(_hash_ngrams(block.words, n + 1), topic=n) for n in range(order)
    ]


def _iter_ml_estimates(
    counts: list[np.ndarray], words: HashedTokens, totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-token maximum-likelihood estimates and context buckets for each order."""
    context_counts = np.full(len(counts[0]), totals.tokens)
    for ngram_counts in counts:
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = _lag_values(ngram_counts, words, at_start=totals.texts)


def _interpolate(
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    weights: list[np.ndarray],
    totals: CorpusTotals,
) -> np.ndarray | float:
    """Interpolate the orders that have ``weights``. Out-of-vocabulary words share one extra vocabulary entry."""
    probs = 1 / (totals.vocabulary + 1)
    for bucket_weights in weights:
        estimate, buckets = next(estimates)
        probs = probs + bucket_weights[buckets] * (estimate - probs)
    return probs


def _held_out_counts(
    block: BlockWithReplies, totals: CorpusTotals, lower: list[np.ndarray]
) -> pa.Table:
    estimates = _iter_ml_estimates(_counts(block, len(lower) + 1), block.words, totals)
    lower_probs = _interpolate(estimates, lower, totals)
    estimate, buckets = next(estimates)
    ratio_bins = np.rint(
        np.log2(np.maximum(estimate / lower_probs, _MIN_RATIO)) * _STEPS_PER_BIT
    ).astype(np.int64)
    bin_ids, token_counts = np.unique(
        ratio_bins * _NUM_BUCKETS + buckets, return_counts=True
    )
    return pa.table({"cell": bin_ids, "tokens": token_counts})


def _maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Run EM for all buckets at once. Add-one smoothing keeps the fitted weights strictly between 0 and 1."""
    sort_indices = np.lexsort((ratios, buckets))
    buckets = buckets[sort_indices]
    ratios = ratios[sort_indices]
    token_counts = token_counts[sort_indices]
    bucket_totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights, previous_weights = (expected_counts + 1) / (bucket_totals + 2), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    for bucket in range(2, _NUM_BUCKETS):
        if not bucket_totals[bucket]:
            weights[bucket] = weights[bucket - 1]
    weights[0] = 0
    return weights


def _score_block(
    block: BlockWithReplies, totals: CorpusTotals, weights: list[np.ndarray]
) -> pa.Table:
    counts = _counts(block, len(weights))
    lengths = block.words.counts + 1
    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    return pa.table(
        {
            "trained": np.full(len(lengths), block.part != _UNTRAINED),
            "n_tokens": lengths,
            "n_known": segment_sums(np.minimum(counts[0], 1), lengths),
            "base_score": segment_sums(np.log10(unigram_probs), lengths),
            "score": segment_sums(
                np.log10(
                    _interpolate(
                        _iter_ml_estimates(counts, block.words, totals), weights, totals
                    )
                ),
                lengths,
            ),
            "doc_id": block.labels,
        }
    )
