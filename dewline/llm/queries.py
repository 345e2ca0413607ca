"""Predefined corpus queries that take ``(spark, data_dir)``. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from dewline.functions.columns import is_true
from dewline.llm.boilerplate import remove_boilerplate
from dewline.llm.decontamination import find_leaks
from dewline.llm.jaccard_join import find_similar_documents
from dewline.llm.language_id import fit_profiles, identify_languages
from dewline.llm.language_model import score_texts
from dewline.llm.licenses import scan_licenses
from dewline.llm.mixing import count_copies, assign_cyclic_weights, measure, plan_mix
from dewline.llm.neighbours import nearest_neighbours
from dewline.llm.secret_scan import scan_secrets

_BASE_SECRETS = ("assign", "access", "hex")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 80% of the documents."""
    scores = score_texts(read_corpus(spark, data_dir), train=~_in_fold(1, of=5))
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, using an 80% Jaccard threshold on five-word shingles."""
    return find_similar_documents(read_corpus(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with 25% of the documents held out."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and return the cleaned text and removed line numbers."""
    cleaned = remove_boilerplate(
        read_corpus(spark, data_dir).select("doc_id", "source", "text")
    )
    return cleaned.select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive terms, and the matching sentences."""
    scanned = scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text"))
    return scanned.select("doc_id", "licenses", "license_terms", "license_sentences")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, using ``doc_id`` as repository and ``source`` as owner.

    Assignments, access keys and hexadecimal strings are counted, and their spans are hashed into ``base_sha256``.
    ``spans`` also includes the other kinds, and marks plausible secrets found in only one source as ``live``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def get_value_spans(verdict: str) -> Column:
        matching_secrets = F.filter(
            "secrets", lambda secret: secret["verdict"] == verdict
        )
        spans = transform(
            matching_secrets,
            lambda secret: build_span(secret, size("secrets"), lit(verdict), "value_"),
        )
        return array_distinct(spans)

    def build_span(
        secret: Column, position: Column, kind: Column, of: str = ""
    ) -> Column:
        fields = {
            "start": secret[f"{of}start"],
            "place": position,
            "kind": kind,
            "end": secret[f"{of}end"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    match_spans = transform(
        "secrets", lambda secret, position: build_span(secret, position, secret["kind"])
    )
    return scan_secrets(
        read_corpus(spark, data_dir), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRETS
        ),
        sha2(format_spans(filter_by_kind(*_BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(sort_array(concat(match_spans, get_value_spans("live")))).alias(
            "spans"
        ),
        *(
            size(get_value_spans(verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    sizes = measure(read_corpus(spark, data_dir))
    mixed = count_copies(sizes, plan_mix(sizes, assign_cyclic_weights(sizes)))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum question overlap."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.question_overlap"), lit(0.0)).alias("overlap"),
        col("leaks.item_id").alias("item_ids"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. A null id belongs to no fold."""
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % of == fold)
