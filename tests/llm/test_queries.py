"""Test the corpus queries against the sample tables."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from dewline.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.helpers import explain_plan


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


@pytest.fixture(scope="module")
def sample(medium_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("name", ["near_duplicate_components", "nearest_embeddings"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir).toArrow(), expected)


def test_boilerplate_removal_matches_reference_sql(spark, medium_dir):
    actual = (
        queries.texts_without_boilerplate(spark, medium_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert (
        actual
        == run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, medium_dir)
        .sort_by("doc_id")
        .to_pylist()
    )
    assert any(row["n_removed"] for row in actual)


def test_language_model_beats_baseline_on_held_out_documents(spark, medium_dir, sample):
    held_out = [
        row
        for row in queries.language_model_scores(spark, medium_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in sample if zlib.crc32(str(n).encode()) % 5 == 1
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_dir, sample, tmp_path
):
    held_out_ids = [n for n in sample if zlib.crc32(str(n).encode()) % 4 == 2]
    mislabelled = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(col("lang"))
    docs = queries.read_corpus(spark, medium_dir).withColumn("lang", mislabelled)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(
        row.doc_id for row in predictions if row.held_out
    ) == held_out_ids and len(predictions) == len(sample)
    assert sum(
        row.lang_pred == sample[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ) > 0.97 * len(held_out_ids)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_flags_benchmark_contamination_with_few_false_positives(
    spark, medium_dir, sample
):
    benchmark_items = pq.read_table(f"{medium_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    contaminated_ids = {
        doc_id
        for doc_id, row in sample.items()
        if any(item in row["text"] for item in benchmark_items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(contaminated_ids)
    )


def test_detects_licenses_in_exactly_the_documents_with_notices(
    spark, medium_dir, sample
):
    expected_ids = {
        doc_id
        for doc_id, row in sample.items()
        if "icense" in row["text"] or "rights reserved" in row["text"]
    }
    assert {
        row.doc_id
        for row in queries.document_licenses(spark, medium_dir).collect()
        if row.licenses
    } == expected_ids


@pytest.mark.parametrize(
    "name", ["texts_without_boilerplate", "document_licenses", "source_mix"]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(explain_plan(getattr(queries, name)(spark, small_dir)))
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
