from pyspark.sql.functions import col

from dewline.llm.tables import materialize_and_clean_shuffle, limit_arrow_batch_size

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_arrow_batch_limit_respects_explicit_session_config(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_KEY, "32m")
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(BATCH_BYTES_KEY),
        configured_session.conf.get(BATCH_BYTES_KEY),
    ) == ("1m", "32m")


def test_materialize_returns_file_backed_df_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    counts = materialize_and_clean_shuffle(
        spark.range(1000).groupBy((col("id") % 10).alias("digit")).count()
    )
    assert (
        counts.inputFiles()
        and counts.count() == 10
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )
