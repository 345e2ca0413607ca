"""Conversions between DataFrames and small driver-side collections of hours, dates and file names."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.functions.times import to_epoch_hour
from dewline.schemas import TIME, build_schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame. Using Arrow produces a local relation and avoids starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_hours_df(spark: SparkSession, hours: Iterable[datetime]) -> DataFrame:
    """Create a DataFrame with one ``batch_hour`` row per distinct value in ``hours``."""
    return create_local_df(
        spark, [(hour,) for hour in sorted(set(hours))], build_schema(batch_hour=TIME)
    )


def collect_batch_hours(df: DataFrame) -> list[datetime]:
    """Collect the sorted, distinct ``batch_hour`` values. The result size is bounded by the time range."""
    return sorted(
        row.batch_hour for row in df.select("batch_hour").distinct().collect()
    )


def event_hours(df: DataFrame) -> set[int]:
    """Collect the distinct, non-null epoch hours of ``event_ts``. The result size is bounded by the time range."""
    return {
        row[0] for row in df.select(to_epoch_hour("event_ts")).distinct().collect()
    } - {None}


def collect_distinct_dates(df: DataFrame, date_column: Column) -> set[str | None]:
    """Collect the distinct dates in ``date_column`` as ISO strings. The result size is bounded by the time range."""
    return {
        row[0]
        for row in df.select(date_column.cast("date").cast("string"))
        .distinct()
        .collect()
    }
