import random

import pytest
from pyspark.sql.functions import col, lit, when

from dewline.llm import language_id
from dewline.llm.language_id import fit_profiles, identify_languages, filter_by_language
from tests.helpers import row_multiset, explain_plan
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    with_clashing_columns,
)

# Syllables for three synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "aa": "ta ne ri so an er",
    "bb": "at en ir os str nn",
    "cc": "жи ву да ко ль не",
}


def generate_language_text(
    rng: random.Random, lang: str, num_words: int, syllables: int = 3
) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=syllables))
        for _ in range(num_words)
    )


def predict_languages(spark, profiles, *texts: str | None) -> list[tuple[str, float]]:
    rows = (
        identify_languages(documents(spark, list(enumerate(texts))), profiles)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.lang_score) for row in rows]


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, generate_language_text(rng, lang, 50), lang)
        for doc_id, lang in enumerate(["aa"] * 60 + ["bb", "cc"] * 10)
    ]
    return fit_profiles(documents(spark, rows))


@pytest.mark.parametrize("syllables", [3, 6], ids=["known words", "unseen words"])
def test_identifies_language_of_held_out_texts(spark, profiles, syllables):
    rng = random.Random(11)
    languages = list(SYLLABLES) * 40
    predictions = predict_languages(
        spark,
        profiles,
        *(
            generate_language_text(rng, lang, 4, syllables).upper() + "!"
            for lang in languages
        ),
    )
    assert [lang for lang, _ in predictions] == languages and min(
        score for _, score in predictions
    ) > 0.9


def test_known_words_take_precedence_and_unseen_words_back_off_to_char_ngrams(spark):
    rows = [
        (1, "abab ababab babab bab " * 20, "aa"),
        (2, "xyz zyx yy abababab " * 20, "bb"),
    ]
    predictions = predict_languages(
        spark,
        fit_profiles(documents(spark, rows)),
        "abababab",
        "baba",
        "qqabqq",
        "qzq",
        "qqq",
    )
    assert [lang for lang, _ in predictions] == [
        "bb",
        "aa",
        "aa",
        "bb",
        "aa",
    ] and predictions[-1][1] == 0.5


def test_score_reflects_word_frequencies(spark):
    profiles = fit_profiles(
        documents(spark, [(1, "si si si no", "aa"), (2, "si ja ja ja", "bb")])
    )
    assert predict_languages(spark, profiles, "Si, si!") == [
        ("aa", pytest.approx(0.75))
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert set(
        predict_languages(
            spark, profiles, None, "", " \n", "12 + 3 = ½ €", "\u0301", "😀"
        )
    ) == {("und", 0.0)}


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, profiles):
    rng = random.Random(12)
    rows = [
        (1, generate_language_text(rng, "bb", 100_000)),
        (2, "漢字 かな 漢字"),
        (3, "404"),
        (4, None),
        (5, generate_language_text(rng, "cc", 1), None),
    ]
    filtered_df = filter_by_language(
        with_clashing_columns(documents(spark, rows)), profiles
    )
    assert row_multiset(filtered_df, "doc_id") == row_multiset(
        [(1,), (5,)]
    ) and keeps_clashing_columns(filtered_df)


def test_filter_keeps_selected_languages_and_evaluates_udf_once(spark, profiles):
    rng = random.Random(14)
    docs = documents(
        spark,
        [
            (doc_id, generate_language_text(rng, lang, 9))
            for doc_id, lang in enumerate(SYLLABLES)
        ],
    )
    filtered_df = filter_by_language(docs, profiles, languages=["aa", "cc"])
    assert (
        row_multiset(filtered_df, "doc_id") == row_multiset([(0,), (2,)])
        and explain_plan(filtered_df).count("guess(") == 1
    )


def test_prediction_uses_full_text(spark, profiles):
    rng = random.Random(13)
    assert (
        predict_languages(
            spark,
            profiles,
            f"{generate_language_text(rng, 'aa', 20_000)} {generate_language_text(rng, 'cc', 40_000)}",
        )[0][0]
        == "cc"
    )


def test_preserves_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows())).withColumn(
        "lang_pred", lit(1)
    )
    predictions_df = identify_languages(docs, fit_profiles(docs))
    assert row_multiset(predictions_df, "lang_pred") == {
        ("und",): 4,
        ("en",): 8,
        ("fr",): 1,
    } and keeps_clashing_columns(predictions_df)


def test_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "word", None), (2, "12", "en")])
    for profiles in (fit_profiles(docs), fit_profiles(documents(spark, []))):
        assert predict_languages(spark, profiles, "word") == [("und", 0.0)]
        assert row_multiset(
            filter_by_language(docs, profiles), "doc_id"
        ) == row_multiset([(1,)])


def test_sample_is_capped_per_language_and_keeps_rare_languages(spark):
    lang = when(col("id") < 3, "rare").otherwise("common").alias("lang")
    docs = spark.range(50_000).select(
        col("id").alias("doc_id"), lang, lit("word").alias("text")
    )
    sample_sizes = dict(
        language_id._sample(docs, 500).groupBy("lang").count().collect()
    )
    assert sample_sizes["rare"] == 3 and 400 < sample_sizes["common"] <= 500
    with pytest.raises(ValueError, match="different values"):
        fit_profiles(docs.withColumn("lang", col("doc_id").cast("string")))
