"""Shared DataFrame helpers for corpus operators, such as building document keys and joining results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, transform, xxhash64

from dewline.scratch import materialize_lookup, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_key() -> Column:
    """Build a null-safe join ``key`` that distinguishes texts even when ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def wrap_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``columns`` by name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Wrap each document as ``row`` and left join ``findings``, which must have at most one row per ``key``."""
    return docs.select(wrap_row(), document_key()).join(
        materialize_lookup(findings), "key", "left"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB for the rest of the session, unless a limit is already configured.

    Text batches reach Spark's 64 MB default, and both the JVM and Python keep several copies of each batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "1m")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
