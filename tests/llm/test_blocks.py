import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dewline.llm import blocks
from dewline.llm.jaccard_join import find_similar_documents
from dewline.llm.language_model import count_ngrams, fit_weights, score_from_counts
from tests.helpers import row_multiset
from tests.llm.corpora import documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(21)
    texts = [generate_text(rng, rng.randrange(1, 120), 300) for _ in range(150)]
    rows = [(n, rng.choice(texts) + rng.choice(["", " more"])) for n in range(400)]
    return documents(spark, rows + edge_case_rows()).repartition(6, "doc_id")


def test_relay_routing_preserves_ngram_scores(corpus, monkeypatch):
    def compute_scores():
        counts = count_ngrams(
            corpus,
            col("doc_id") % 5 != 1,
            col("doc_id") % 7 == 0,
            order=2,
            block_words=10_000,
        )
        return counts.training, row_multiset(
            score_from_counts(counts, fit_weights(counts))
        )

    expected = compute_scores()
    monkeypatch.setattr(blocks, "FAN_OUT", 2)
    assert compute_scores() == expected


def test_relay_routing_preserves_similarity_links(corpus, monkeypatch):
    expected = row_multiset(
        find_similar_documents(corpus, count_links=True, block_words=10_000)
    )
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    assert (
        row_multiset(
            find_similar_documents(corpus, count_links=True, block_words=10_000)
        )
        == expected
    )


def test_block_fan_out_and_shard_fan_in_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    rng = random.Random(22)
    docs_df = documents(
        spark, [(n, generate_text(rng, 500)) for n in range(32)]
    ).repartitionById(32, col("doc_id").cast("int"))
    word_blocks = blocks.build_word_blocks(
        docs_df, col("doc_id"), lit(0), block_words=500
    )

    def build_replies(shard: blocks.Shard) -> dict:
        return {
            "reply": shard.replies(shard.totals()),
            "heard": [1] * len(shard.slots()),
        }

    replies_df = blocks.count_keys(
        word_blocks,
        lambda tokens: tokens.hashes,
        build_replies,
        "reply binary, heard long",
        16_000,
        500,
    )
    assert row_multiset(replies_df.groupBy("block").count(), "count") == {(4,): 32}
    assert replies_df.agg(F.sum("heard")).first()[0] <= 16 * 4
