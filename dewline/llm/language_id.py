"""Language identification with word-to-character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word found in any language profile is scored by its log frequency in each. Out-of-vocabulary words back off to
character n-grams: the longest first, and shorter ones only if none match. A text's score is the mean over its words.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    lit,
    log10,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dewline.llm.arrays import (
    parent_indices,
    concat_ranges,
    start_offsets,
    segment_sums,
)
from dewline.llm.tables import (
    materialize_and_clean_shuffle,
    unwrap_row,
    limit_arrow_batch_size,
    wrap_row,
)
from dewline.llm.words import extend_hashes, normalize_text, split_words, text_slices

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 4000
MIN_FREQUENCY = 1e-6
MIN_SCORE = 0.5
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 5
# Smoothing: a feature missing from a language's profile gets the minimum frequency divided by this factor.
_UNSEEN_FACTOR = 10
_LETTERS = r"\p{L}\p{M}"
_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Sparse feature-by-language scores. Each hash in ``features`` has ``counts`` entries, each with a language index
    (``knows``) and a log10 frequency ratio relative to a language without that feature (``gains``).
    """

    languages: list[str]
    features: np.ndarray
    counts: np.ndarray
    knows: np.ndarray
    gains: np.ndarray


def fit_profiles(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    min_frequency: float = MIN_FREQUENCY,
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``, using a hash-based sample of up to ``sample_documents`` ids per language.

    Rows with a null text or language are ignored. Counting is distributed. Each profile keeps the features with a
    relative frequency of at least ``min_frequency``, computed separately for words and for each n-gram length. This
    bounds the model at ``6 / min_frequency`` entries per language. Raises ``ValueError`` if there are more than
    :data:`MAX_LANGUAGES` languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    sample_df = _sample(labelled_df, sample_documents).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_features, "lang string, kind long, feature long, count long"
    )
    counts_df = materialize_and_clean_shuffle(
        partial_counts_df.groupBy("lang", "kind", "feature").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = broadcast(
        counts_df.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    )
    frequency_ratio = col("count") / col("total") / min_frequency
    frequent_df = counts_df.join(totals_df, ["lang", "kind"]).where(
        frequency_ratio >= 1
    )
    entries = frequent_df.select(
        "feature",
        "lang",
        log10(frequency_ratio * _UNSEEN_FACTOR).cast("float").alias("gain"),
    ).toArrow()

    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    languages = pc.unique(entries["lang"]).sort()
    features, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    lang_indices = pc.index_in(entries["lang"], languages).to_numpy().astype(np.int16)
    return LanguageProfiles(
        languages.to_pylist(),
        features,
        entry_counts,
        lang_indices,
        entries["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language (``lang_pred``) of each full ``text`` and its confidence (``lang_score``, 0 to 1).

    Words are lowercased runs of letters. The score is the geometric mean word likelihood, normalised across languages,
    so it is lower for mixed-language texts and unseen scripts regardless of length. Ties go to the language that sorts
    first. Null texts and texts without letters get ``und`` with score 0, as do all texts if the profiles are empty.
    All rows are preserved, and existing columns with these two names are overwritten.
    """
    predictions_df = docs.select(wrap_row(), _predict_language(profiles).alias("guess"))
    return unwrap_row(
        predictions_df, lang_pred=col("guess.lang"), lang_score=col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` scores above ``min_score`` in one of ``languages`` (default: any).

    If the profiles are empty, no language can be predicted, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(profiles)
    allowed_languages = profiles.languages if languages is None else languages
    return docs.where(
        (prediction["score"] > min_score) & prediction["lang"].isin(*allowed_languages)
    )


def _sample(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample documents per language by hashing ids into exponentially rarer levels.

    Each language takes as many of its highest levels as fit within ``max_documents``, but always at least one.
    """
    uniform_hash = (shiftrightunsigned(xxhash64("doc_id"), 11) + 1) / 2**53
    levels_df = labelled_df.withColumn("level", floor(-8 * log2(uniform_hash)))
    histogram_df = levels_df.groupBy("lang", "level").count()
    histogram_df = histogram_df.withColumn(
        "taken", F.sum("count").over(Window.partitionBy("lang").orderBy(desc("level")))
    )
    selected_df = histogram_df.where(
        (col("taken") <= max_documents) | (col("taken") == col("count"))
    )
    min_levels = (
        selected_df.groupBy("lang")
        .agg(F.min("level").alias("lowest"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(min_levels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    min_levels = broadcast(labelled_df.sparkSession.createDataFrame(min_levels))
    return levels_df.join(min_levels, "lang").where(col("level") >= col("lowest"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    ):
        for lang in pc.unique(rows["lang"]):
            vocabulary, token_ids, _ = _tokenise(
                rows["text"].filter(pc.equal(rows["lang"], lang))
            )
            word_counts = np.bincount(token_ids, minlength=len(vocabulary))
            for kind in range(_MAX_NGRAM_LENGTH + 1):
                features, word_indices = _extract_features(vocabulary, kind)
                feature_indices, unique_features = pd.factorize(features)
                counts = np.bincount(feature_indices, word_counts[word_indices]).astype(
                    np.int64
                )
                columns = [
                    pa.repeat(lang, len(counts)),
                    np.full(len(counts), kind),
                    unique_features,
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "kind", "feature", "count"])


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each token, and the token count of each text."""
    tokens = pc.ascii_split_whitespace(normalize_text(texts.fill_null(""), _LETTERS))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    return words.dictionary, words.indices.to_numpy(), lengths


def _extract_features(vocabulary: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of whole words or space-padded character ``kind``-grams, and the word index of each hash."""
    if kind == _WHOLE_WORD:
        return split_words(vocabulary).hashes.view(np.int64), np.arange(len(vocabulary))
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    counts = lengths - 2 if kind == 1 else np.maximum(lengths - kind + 1, 0)
    ngram_starts = concat_ranges(start_offsets(lengths) + (kind == 1), counts)
    hashes = np.full(len(ngram_starts), kind, np.uint64)
    for offset in range(kind):
        hashes = extend_hashes(hashes, code_points[ngram_starts + offset])
    return hashes.view(np.int64), parent_indices(counts)


def _predict_language(profiles: LanguageProfiles) -> Column:
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(profiles)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    classifier.guess(texts[text_slice])
                    for text_slice in text_slices(texts)
                ]
            )

    if not profiles.languages:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    return arrow_udf(predict_batches, "lang string, score double")(
        make_valid_utf8("text")
    )


class _LanguageClassifier:
    """Classifies texts using a hash index over the profile features, built once per task."""

    def __init__(self, profiles: LanguageProfiles):
        self._profiles = profiles
        self._index = pd.Index(profiles.features)
        self._starts = start_offsets(profiles.counts)

    def guess(self, texts: pa.Array) -> pa.StructArray:
        vocabulary, token_ids, lengths = _tokenise(texts)
        mean_gains = np.stack(
            [
                segment_sums(gains[token_ids], lengths)
                for gains in self._word_gains(vocabulary)
            ]
        )
        mean_gains /= np.maximum(lengths, 1)
        scores = 1 / np.exp(math.log(10) * (mean_gains - mean_gains.max(axis=0))).sum(
            axis=0
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        languages = pc.if_else(
            has_letters,
            pa.array(self._profiles.languages).take(mean_gains.argmax(axis=0)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [languages, pc.if_else(has_letters, scores, 0.0)], ["lang", "score"]
        )

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of gains. Words with no known features get 0 in every language."""
        profiles = self._profiles
        unscored = np.arange(len(vocabulary))
        gains = np.zeros((len(profiles.languages), len(vocabulary)))
        for kind in (_WHOLE_WORD, *range(_MAX_NGRAM_LENGTH, 0, -1)):
            features, word_indices = _extract_features(vocabulary.take(unscored), kind)
            feature_indices = self._index.get_indexer(features)
            feature_indices, word_indices = (
                feature_indices[feature_indices >= 0],
                word_indices[feature_indices >= 0],
            )
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            entry_indices = concat_ranges(
                self._starts[feature_indices], profiles.counts[feature_indices]
            )
            word_indices = np.repeat(word_indices, profiles.counts[feature_indices])
            flat_indices = (
                profiles.knows[entry_indices].astype(np.int64) * len(vocabulary)
                + unscored[word_indices]
            )
            np.add.at(
                gains.ravel(),
                flat_indices,
                profiles.gains[entry_indices] / match_counts[word_indices],
            )
            unscored = unscored[match_counts == 0]
        return gains
