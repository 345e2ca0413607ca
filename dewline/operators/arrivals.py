"""Deduplication, lateness profiling and data quality metrics for incoming raw readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    to_date,
    when,
)

from dewline.functions.numbers import nan_to_null
from dewline.functions.times import to_epoch_hour
from dewline.operators.event_times import (
    filter_keyed_readings,
    with_parsed_time,
    drop_invalid_times,
)
from dewline.operators.groups import first_per_key, join_summary, last_per_key
from dewline.schemas import KEY, MEASURES

ARRIVAL_ORDER = ("batch_hour", "reading_id")


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Return the first raw reading to arrive for each device and valid event time."""
    return first_per_key(filter_keyed_readings(readings), KEY, ARRIVAL_ORDER)


def deduplicate_by_arrival(readings: DataFrame) -> DataFrame:
    """Keep the last raw reading to arrive for each device and valid event time, as it supersedes earlier ones."""
    return last_per_key(filter_keyed_readings(readings), KEY, ARRIVAL_ORDER)


def lateness_profile(readings: DataFrame) -> DataFrame:
    """Summarize reading counts and lag ranges by batch date and lateness bucket."""
    lag = col("lag_hours")
    lateness_bucket = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "ahead")
        .when(lag == 0, "on_time")
        .when(lag <= 24, "within_day")
        .when(lag <= 7 * 24, "within_week")
        .otherwise("older")
    )
    with_lag = with_parsed_time(readings).withColumn(
        "lag_hours",
        (to_epoch_hour("batch_hour") - to_epoch_hour("event_ts")).cast("long"),
    )
    # Pre-aggregate by device and day, because the two distinct counts expand their input rows threefold.
    per_device_day = with_lag.groupBy(
        to_date("batch_hour").alias("batch_date"),
        lateness_bucket.alias("lateness"),
        "device_id",
        to_date("event_ts").alias("event_date"),
    ).agg(
        count("*").alias("readings"),
        F.min(lag).alias("least"),
        F.max(lag).alias("greatest"),
    )
    return per_device_day.groupBy("batch_date", "lateness").agg(
        F.sum("readings").alias("readings"),
        count_distinct("device_id").alias("devices"),
        count_distinct("event_date").alias("event_dates"),
        F.min("least").alias("min_lag_hours"),
        F.max("greatest").alias("max_lag_hours"),
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Find duplicate keys using null-safe equality and flag those with conflicting values."""
    valid_readings = drop_invalid_times(readings)
    # Duplicate keys are rare, so find them first to avoid running the two distinct counts on every key.
    duplicate_keys = valid_readings.groupBy(*KEY).count().filter(col("count") > 1)
    payload = struct(*map(nan_to_null, MEASURES), "sensor_type")
    return (
        join_summary(valid_readings, duplicate_keys, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("batch_hour").alias("files"),
            F.min("batch_hour").alias("first_batch"),
            F.max("batch_hour").alias("last_batch"),
            count_distinct(payload).alias("variants"),
        )
        .withColumn("is_conflict", col("variants") > 1)
    )


def quality_counters(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Count raw rows per hourly file with a missing key field, measure or config entry, or with a duplicate key."""
    per_key = (
        with_parsed_time(readings.withColumn("has_text", col("event_ts").isNotNull()))
        .groupBy("batch_hour", *KEY, "has_text")
        .agg(
            count("*").alias("copies"),
            *[
                count_if(nan_to_null(measure).isNull()).alias(f"missing_{measure}")
                for measure in MEASURES
            ],
        )
    )
    config_counts = (
        config.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(count("*").alias("lines"))
    )
    has_invalid_time = col("has_text") & col("event_ts").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        join_summary(per_key, config_counts, ["device_id"])
        .groupBy("batch_hour")
        .agg(
            F.sum("copies").alias("readings"),
            count_rows_where(col("device_id").isNull()).alias("null_ids"),
            count_rows_where(~col("has_text")).alias("null_times"),
            count_rows_where(has_invalid_time).alias("invalid_times"),
            *[
                F.sum(f"missing_{measure}").alias(f"missing_{measure}")
                for measure in MEASURES
            ],
            count_rows_where(col("lines").isNull()).alias("unconfigured"),
            (count_rows_where(~has_invalid_time) - count_if(~has_invalid_time)).alias(
                "duplicates"
            ),
        )
    )
