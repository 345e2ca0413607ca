"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Nulls, duplicate rows and extra columns are handled as documented by each operator, and
empty input produces empty output. ``python corpus_pipeline.py DATA OUTPUT`` writes the mix as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dewline.llm.boilerplate import drop_boilerplate
from dewline.llm.decontamination import drop_contaminated
from dewline.llm.jaccard_join import drop_near_duplicates
from dewline.llm.language_id import fit_profiles, filter_by_language
from dewline.llm.mixing import assign_cyclic_weights, measure, plan_mix, sample_mix
from dewline.llm.queries import read_corpus
from dewline.scratch import create_scratch_dir, scratch_scope
from dewline.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the ``lang`` labels and drop documents with no letters or no clear language match."""
    return filter_by_language(docs, fit_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, drop boilerplate-only documents, and recompute ``n_chars``."""
    return drop_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count using cyclic source weights of 5, 2, 1, with one row per document epoch."""
    source_sizes = measure(docs)
    return sample_mix(docs, plan_mix(source_sizes, assign_cyclic_weights(source_sizes)))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output and releasing its scratch tables."""
    docs = read_corpus(spark, sf_dir)
    staging_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean a corpus and mix its sources.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data).write.parquet(folders.output)
