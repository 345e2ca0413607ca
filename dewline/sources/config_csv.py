"""CSV reader and writer for config snapshots."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    struct,
)

from dewline.filesystem import escape_glob
from dewline.functions.columns import column
from dewline.functions.numbers import parse_measure
from dewline.functions.times import parse_date
from dewline.schemas import CONFIG_HEADER

# Quotes are escaped by doubling them. There is no other escape character.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# A null sentinel that appears in no file lets the reader distinguish an empty field (null) from a quoted empty string.
_READ_OPTIONS = _DIALECT | {"nullValue": uuid.uuid4().hex}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read a config file or a directory of part files, resolving columns by header name.

    Missing columns and unparseable values become null, and unknown columns are kept as strings. If there is no
    ``line_id`` column, data rows are numbered from 1, continuing across part files in file name order.
    """
    path = escape_glob(path)
    df = spark.read.options(
        **_READ_OPTIONS, multiLine=_has_quoted_line_breaks(spark, path)
    ).csv(path)
    if "line_id" not in df.columns:
        df = _with_line_numbers(df)
    df = df.withColumns(
        {
            name: lit(None).cast("string")
            for name in CONFIG_HEADER
            if name not in df.columns
        }
    )
    return df.select(
        col("line_id").try_cast("long"),
        "device_id",
        "device_type",
        parse_measure("scale").alias("cal_scale"),
        parse_measure("offset").alias("cal_offset"),
        parse_date("calibration_date").alias("calibration_date"),
        *[
            column(name)
            for name in df.columns
            if name not in ("line_id", *CONFIG_HEADER)
        ],
    )


def config_writer(config: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for ``config`` with the standard header columns first, followed by any extra columns."""
    standard_columns = [
        col(name).alias(header) for header, name in CONFIG_HEADER.items()
    ]
    extra_columns = [
        column(name) for name in config.columns if name not in CONFIG_HEADER.values()
    ]
    return (
        config.select(*standard_columns, *extra_columns)
        .write.format("csv")
        .options(**_WRITE_OPTIONS)
    )


def write_config(config: DataFrame, path: str) -> None:
    """Write ``config`` to ``path`` as CSV, overwriting any existing data."""
    config_writer(config).mode("overwrite").save(path)


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_id``. Spark preserves order only within a file block, so offset each block by the preceding row count."""
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    df = df.withColumns({"_block": block, "_read": monotonically_increasing_id()})
    preceding_count = F.sum("count").over(Window.orderBy("_block")) - col("count")
    offsets = (
        df.groupBy("_block").count().select("_block", preceding_count.alias("_before"))
    )
    block_numbered = df.withColumn(
        "line_id", row_number().over(Window.partitionBy("_block").orderBy("_read"))
    )
    numbered = block_numbered.join(offsets, "_block").withColumn(
        "line_id", col("line_id") + col("_before")
    )
    return numbered.drop("_block", "_read", "_before")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether ``multiLine`` is needed. It makes files unsplittable, so it is enabled only when required."""
    has_unbalanced_quotes = regexp_count("value", lit('"')).bitwiseAND(1) == 1
    return not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
