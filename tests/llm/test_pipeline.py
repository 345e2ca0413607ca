import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from dewline import scratch
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text(random.Random(20), 30)
# How many of the 13 edge-case rows each stage retains. Mixing is omitted because it repeats and samples rows.
EXPECTED_RETAINED = {
    "language_id": 9,
    "line_dedup": 13,
    "jaccard_join": 12,
    "decontamination": 13,
}


def with_length(docs):
    return docs.withColumn("n_chars", length("text").cast("long"))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, data_dir):
    rng = random.Random(21)
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(240)}
    rows = [
        (n, f"Accept our cookies\n{text}", "en", f"site{n % 12:02d}")
        for n, text in clean_texts.items()
    ]
    dirty_texts = [
        "1234 ***",
        "Accept our cookies",
        clean_texts[0],
        f"{clean_texts[12]} extra",
        f"{generate_text(rng, 80)} {BENCHMARK_TEXT}",
    ]
    rows += [
        (doc_id, text, "en", "site00") for doc_id, text in enumerate(dirty_texts, 1000)
    ]
    with_length(documents(spark, rows)).write.parquet(f"{data_dir}/documents.parquet")

    mix_df = corpus_pipeline.run(spark, data_dir)
    output_rows = mix_df.collect()
    assert all(
        (row.text, row.n_chars)
        == (clean_texts[row.doc_id], len(clean_texts[row.doc_id]))
        for row in output_rows
    )
    assert row_multiset(mix_df.filter("source = 'site00'"), "doc_id") == {
        (n,): 2 for n in range(0, 240, 12)
    }
    assert len(output_rows) == pytest.approx(1.5 * len(clean_texts), abs=6)


def test_output_is_unchanged_when_broadcast_joins_are_disabled(
    spark, medium_dir, configure, monkeypatch
):
    broadcast_result = row_multiset(corpus_pipeline.run(spark, medium_dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    assert row_multiset(corpus_pipeline.run(spark, medium_dir)) == broadcast_result


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    docs = with_clashing_columns(with_length(documents(spark, edge_case_rows())))
    result = stage(spark, docs, data_dir)
    assert keeps_clashing_columns(result)
    if name in EXPECTED_RETAINED:
        assert (result.dtypes, result.count()) == (docs.dtypes, EXPECTED_RETAINED[name])
    else:
        assert result.dtypes == [*docs.dtypes, ("epoch", "int")]
    assert stage(spark, docs.limit(0), data_dir).collect() == []
