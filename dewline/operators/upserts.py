"""Key-based upsert and merge operators. A key containing a null never matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.numbers import nan_to_null
from dewline.functions.readings import has_key
from dewline.operators.groups import join_summary, last_per_key
from dewline.schemas import CALIBRATED, KEY


def distinct_non_null_keys(df: DataFrame) -> DataFrame:
    """Return the distinct keys of ``df`` in which every key column is non-null."""
    return df.filter(has_key()).select(*KEY).distinct()


def delete_by_key(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows whose key is not in ``batch_df``."""
    return join_summary(stored_df, distinct_non_null_keys(batch_df), KEY, "left_anti")


def find_key_conflicts(
    incoming_df: DataFrame,
    rank: Column,
    stored_df: DataFrame | None = None,
    stored_rank: Column | None = None,
) -> DataFrame:
    """Return the incoming keys for which some row is superseded, once per stored ``_file`` containing the key.

    For each key, only the incoming rows with the highest ``rank`` are kept. They replace the stored rows unless
    ``stored_rank`` is higher. Most keys are new and unique, so the result is small. The incoming keys are scanned
    once and never broadcast: Spark would use their Parquet size, which greatly underestimates their size in memory.
    """
    max_rank = col("_winning_rank")
    min_rank = col("_worst_rank")
    key_ranks = incoming_df.filter(has_key()).groupBy(*KEY)
    key_ranks = key_ranks.agg(
        F.max(rank).alias("_winning_rank"), F.min(rank).alias("_worst_rank")
    )
    conflicts_df = key_ranks.filter(min_rank < max_rank).withColumn(
        "_replaces_stored", lit(False)
    )
    if stored_df is not None:
        # Use a struct as the join key. With separate columns, the incoming side would inherit the stored side's
        # filters and be scanned again, and a hot stored key could not be split.
        join_key = struct(*KEY).alias("_key")
        stored_keys_df = stored_df.select(
            join_key, *KEY, "_file", stored_rank.alias("_stored_rank")
        )
        matched_df = stored_keys_df.join(
            key_ranks.select(join_key, max_rank, min_rank).hint("merge"), "_key"
        )
        replaces_stored = ~is_true(col("_stored_rank") > max_rank)
        winning_rank = greatest("_stored_rank", max_rank)
        matched_df = matched_df.withColumns(
            {"_replaces_stored": replaces_stored, "_winning_rank": winning_rank}
        ).drop("_stored_rank")
        conflicts_df = (
            matched_df.distinct()
            .drop("_key")
            .unionByName(conflicts_df, allowMissingColumns=True)
        )
    return conflicts_df


def filter_incoming_rows(
    incoming_df: DataFrame, rank: Column, conflicts_df: DataFrame
) -> DataFrame:
    """Drop the incoming rows that are superseded according to :func:`find_key_conflicts`."""
    superseded_keys_df = conflicts_df.filter(col("_worst_rank") < col("_winning_rank"))
    return join_summary(
        incoming_df, superseded_keys_df, KEY, "left_anti", rank < col("_winning_rank")
    )


def filter_stored_rows(stored_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    """Drop the stored rows that are superseded according to :func:`find_key_conflicts`."""
    return join_summary(
        stored_df, conflicts_df.filter("_replaces_stored"), KEY, "left_anti"
    )


def latest_batch_rows(batches_df: DataFrame) -> DataFrame:
    """Return all rows from each key's latest ``batch_hour``, as if the batches were upserted in hour order."""
    return filter_incoming_rows(
        batches_df, col("batch_hour"), find_key_conflicts(batches_df, col("batch_hour"))
    )


def find_merge_matches(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the keys present on both sides, each with its source row count and every stored ``_file``."""
    source_counts_df = (
        source_df.filter(has_key()).groupBy(*KEY).agg(count("*").alias("_offers"))
    )
    grouped_matches = join_summary(
        stored_df.select(*KEY, "_file"), source_counts_df, KEY, "inner"
    ).groupBy(*KEY, "_offers")
    return grouped_matches.agg(collect_set("_file").alias("_files"))


def strict_merge(
    stored_df: DataFrame, source_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Merge ``source_df`` into ``stored_df`` using the output of :func:`find_merge_matches`.

    A stored row is updated if exactly one source row matches its key. If several match, it is left unchanged and
    :func:`rejected_rows` returns those source rows. Unmatched source rows are inserted.
    """
    update_keys_df = matches_df.filter(col("_offers") == 1)
    updated_df = join_summary(
        stored_df.select(*KEY),
        join_summary(source_df, update_keys_df, KEY, "left_semi"),
        KEY,
        "inner",
    )
    inserted_df = join_summary(source_df, matches_df, KEY, "left_anti")
    return (
        join_summary(stored_df, update_keys_df, KEY, "left_anti")
        .unionByName(updated_df)
        .unionByName(inserted_df)
    )


def with_merge_actions(
    merged_df: DataFrame, matches_df: DataFrame, is_new: Column
) -> DataFrame:
    """Label each row with its :func:`strict_merge` action: ``updated``, ``conflict``, ``inserted`` or ``kept``."""
    match_count = col("_offers")
    action = (
        when(match_count == 1, "updated")
        .when(match_count > 1, "conflict")
        .when(is_new, "inserted")
        .otherwise("kept")
    )
    return (
        join_summary(merged_df, matches_df, KEY)
        .withColumn("merge_action", action)
        .drop("_offers", "_files")
    )


def rejected_rows(source_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the source rows that :func:`strict_merge` rejects because several of them match the same stored key."""
    return join_summary(
        source_df, matches_df.filter(col("_offers") > 1), KEY, "left_semi"
    )


def preview_changes(stored_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Classify each key of ``batches_df`` by the effect of a load: ``insert``, ``move``, ``update`` or ``unchanged``.

    Rows on both sides are counted per distinct set of values, then rolled up by device type and by key. This
    compares them as multisets without collecting the rows of a key.
    """
    incoming_df = latest_batch_rows(batches_df.filter(has_key()))
    compare_cols = [
        "device_type",
        *[nan_to_null(name).alias(name) for name in CALIBRATED],
        "anomaly_flag",
    ]
    affected_df = join_summary(
        stored_df.filter(has_key()),
        distinct_non_null_keys(batches_df),
        KEY,
        "left_semi",
    )
    combined_df = incoming_df.select(*KEY, *compare_cols, "batch_hour").unionByName(
        affected_df.select(*KEY, *compare_cols), allowMissingColumns=True
    )
    incoming_count = col("incoming_rows")
    stored_count = col("stored_rows")
    rollup_aggs = [
        F.max("batch_hour").alias("batch_hour"),
        F.sum(incoming_count).alias("incoming_rows"),
        F.sum(stored_count).alias("stored_rows"),
    ]
    change_type = (
        when(stored_count == 0, "insert")
        .when(col("moved"), "move")
        .when(col("equal"), "unchanged")
        .otherwise("update")
    )
    return (
        combined_df.groupBy(*KEY, "device_type", *CALIBRATED, "anomaly_flag")
        .agg(
            F.max("batch_hour").alias("batch_hour"),
            count("batch_hour").alias("incoming_rows"),
            count_if(col("batch_hour").isNull()).alias("stored_rows"),
        )
        .groupBy(*KEY, "device_type")
        .agg(*rollup_aggs, bool_and(incoming_count == stored_count).alias("equal"))
        .groupBy(*KEY)
        .agg(
            *rollup_aggs,
            bool_and("equal").alias("equal"),
            bool_or((incoming_count == 0) | (stored_count == 0)).alias("moved")
        )
        .select(
            *KEY,
            "batch_hour",
            "incoming_rows",
            "stored_rows",
            change_type.alias("change_type")
        )
    )


def deduplicate_by_key(stored_df: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each non-null key."""
    # The columns after the first are tie-breakers that make the choice deterministic within a single load.
    order_cols = [
        "ingestion_ts",
        *map(nan_to_null, CALIBRATED),
        "device_type",
        "anomaly_flag",
    ]
    return last_per_key(stored_df.filter(has_key()), KEY, order_cols)
