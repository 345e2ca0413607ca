"""Jobs that export readings for downstream teams. Each writes a new directory and fails if the path exists."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from dewline.filesystem import escape_glob
from dewline.operators.event_times import with_parsed_time
from dewline.operators.quality import validate_rows
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import BIGINT, KEY, TEXT, build_schema
from dewline.sources.frames import create_local_df

# Spark pads part numbers to five digits, so more files than this would not sort by name.
_MAX_SORTED_FILES = 100_000


def export_sorted(readings: DataFrame, path: str) -> DataFrame:
    """Write raw ``readings`` to Parquet, globally sorted by device, time and arrival when read in file name order.

    ``event_ts`` is parsed, and the raw string is kept as ``event_ts_text``. Sort keys are unique, so range partitioning
    splits even a single hot device evenly. Returns the written rows with a 1-based ``sort_position``.
    """
    spark = readings.sparkSession
    order_cols = [asc_nulls_last(name) for name in (*KEY, "batch_hour", "reading_id")]
    parsed_df = with_parsed_time(readings.withColumn("event_ts_text", col("event_ts")))
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_SORTED_FILES:
        parsed_df = parsed_df.repartitionByRange(_MAX_SORTED_FILES, *order_cols)
    parsed_df.orderBy(*order_cols).write.parquet(path)

    written_df = (
        spark.read.schema(parsed_df.schema)
        .parquet(escape_glob(path))
        .withColumns(
            {"_file": col("_metadata.file_name"), "_row": col("_metadata.row_index")}
        )
    )
    row_counts = sorted(written_df.groupBy("_file").count().collect())
    offsets = zip(
        (name for name, _ in row_counts),
        accumulate((count for _, count in row_counts), initial=1),
    )
    joined_df = written_df.join(
        broadcast(
            create_local_df(spark, offsets, build_schema(_file=TEXT, _start=BIGINT))
        ),
        "_file",
    )
    return joined_df.withColumn("sort_position", col("_start") + col("_row")).drop(
        "_file", "_row", "_start"
    )


def split_by_quality(
    batches_df: DataFrame, path: str, order_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write valid rows to ``destination=clean`` and invalid rows, with failure reasons, to ``destination=quarantine``.

    Both partitions under ``path`` are written in one pass, so every row is in exactly one. Returns the written rows.
    """
    validated_df = validate_rows(batches_df, order_col, rules)
    validated_df.write.partitionBy("destination").parquet(path)
    return batches_df.sparkSession.read.schema(validated_df.schema).parquet(
        escape_glob(path)
    )
