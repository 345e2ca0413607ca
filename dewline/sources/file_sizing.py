"""Repartitioning helpers that make partitioned writes produce files of a target size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from dewline.operators.groups import join_summary
from dewline.schemas import BIGINT, INT, TEXT, build_schema
from dewline.sources.frames import create_local_df

DEFAULT_TARGET_FILE_BYTES = 512 * 1024 * 1024

# Parquet v2 delta-encodes IDs and timestamps, and zstd compresses better than the default codec.
# A small dictionary page size makes the writer fall back from dictionary encoding early on high-cardinality columns.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 128 * 1024,
}

ORIGIN_COLUMN = "_origin"
ORIGIN_TYPE = build_schema(file=TEXT, bytes=BIGINT, row=BIGINT, load=INT)


def with_origin(parquet_df: DataFrame) -> DataFrame:
    """Add a struct with the source ``file``, its size in ``bytes``, the ``row`` index and the file name's ``load`` number."""
    # Failed casts are slow even with try_cast, so only cast file names that start with a digit.
    numbered_file_name = when(
        col("_metadata.file_name") < ":", col("_metadata.file_name")
    )
    return parquet_df.withColumn(
        ORIGIN_COLUMN,
        struct(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("bytes"),
            col("_metadata.row_index").alias("row"),
            substring_index(numbered_file_name, "-", 1).try_cast("int").alias("load"),
        ),
    )


def repartition_by_file_size(
    df: DataFrame, partition_by: Sequence[str], target_bytes: int, flags_column: str
) -> DataFrame:
    """Repartition ``df``, which must have the origin column, so that each task writes one output file.

    The file count for each table partition is derived from the current on-disk size of its rows. Rows are hashed by
    origin, which distributes even duplicate rows evenly and is deterministic across stage retries. The integer
    ``flags_column`` is replaced with its bitwise OR over the table partition.
    """
    file_fraction = col("count") / F.sum("count").over(Window.partitionBy("file"))
    partition_sizes = (
        df.groupBy(
            *partition_by,
            flags_column,
            f"{ORIGIN_COLUMN}.file",
            f"{ORIGIN_COLUMN}.bytes",
        )
        .count()
        .withColumn("bytes", file_fraction * col("bytes"))
        .groupBy(*partition_by)
        .agg(bit_or(flags_column), F.sum("bytes"))
    )
    plan, num_tasks = [], 0
    for *partition_values, bitmask, size_bytes in partition_sizes.collect():
        num_files = math.ceil((size_bytes or 1) / target_bytes)
        plan.append((*partition_values, bitmask, num_tasks, num_files))
        num_tasks += num_files
    schema = build_schema(
        df.select(*partition_by, flags_column).schema, _first_task=INT, _files=INT
    )
    if partition_by:
        df = join_summary(
            df.drop(flags_column),
            create_local_df(df.sparkSession, plan, schema),
            partition_by,
        )
    else:
        df = df.withColumns(
            dict(
                zip(schema.names, map(lit, plan[0] if plan else (0, 0, 1)), strict=True)
            )
        )
    task_id = col("_first_task") + pmod(
        xxhash64(f"{ORIGIN_COLUMN}.bytes", f"{ORIGIN_COLUMN}.row"), col("_files")
    )
    assigned = df.withColumn("_task", task_id.cast("int")).drop(
        ORIGIN_COLUMN, "_first_task", "_files"
    )
    return assigned.repartitionById(max(num_tasks, 1), "_task").drop("_task")
