"""Identify reclaimable storage from the commit history and file listing of a versioned table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lead,
    left,
    length,
    lit,
    max_by,
    substring_index,
    when,
)

from dewline.operators.groups import join_summary
from dewline.operators.monitoring import mark_expired
from dewline.scratch import materialize_lookup


def find_unused_folders(
    load_log: DataFrame,
    manifest_entries: DataFrame,
    files: DataFrame,
    cutoff: datetime,
    retain_last: int = 5,
) -> DataFrame:
    """Return the folders under ``data/`` in the ``files`` listing that no retained commit references.

    Commits expire as in :func:`~dewline.operators.monitoring.mark_expired`. ``manifest_entries`` records the folders
    each commit added and removed. A commit references a folder if its latest entry as of that commit is an ``add``.
    The ``reason`` is ``expired`` if only expired commits reference the folder, and ``orphan`` if none ever did.
    Nothing is deleted.
    """
    commits = materialize_lookup(
        mark_expired(load_log, cutoff, retain_last).select(
            "load_id", "recency", "expired"
        )
    )
    retained_count = commits.filter(~col("expired")).count()
    latest_actions = (
        manifest_entries.filter(col("action").isin("add", "remove"))
        .groupBy("folder_path", "load_id")
        .agg(max_by(col("action") == "add", "entry_id").alias("adds"))
        .join(commits, "load_id")
    )
    # A folder has at most one row per commit. Retained commits are the newest, so one of them references an added
    # folder unless the folder's next action occurs at or before the oldest retained commit.
    next_action_recency = lead("recency", default=0).over(
        Window.partitionBy("folder_path").orderBy(desc("recency"))
    )
    add_actions = latest_actions.withColumn(
        "needed", next_action_recency < retained_count
    ).filter("adds")
    folder_usage = add_actions.groupBy("folder_path").agg(
        bool_or("needed").alias("needed")
    )

    path = col("file_path")
    folder_path = left(
        path, length(path) - length(substring_index(path, "/", -1)) - 1
    ).alias("folder_path")
    folder_stats = (
        files.filter(path.startswith("data/"))
        .groupBy(folder_path)
        .agg(
            count("*").alias("file_count"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    reason = (
        when(col("needed").isNull(), "orphan")
        .when(~col("needed"), "expired")
        .alias("reason")
    )
    folders_with_usage = join_summary(folder_stats, folder_usage, ["folder_path"])
    return folders_with_usage.select(
        "folder_path", reason, *folder_stats.columns[1:]
    ).dropna(subset="reason")
