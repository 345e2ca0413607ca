"""Parse and validate device-reported timestamps, and derive event dates and hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    hour,
    lit,
    raise_error,
    to_date,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.readings import has_key
from dewline.functions.times import hour_key, hours, parse_time


def with_parsed_time(readings: DataFrame) -> DataFrame:
    """Parse the ``event_ts`` string as a timestamp, setting invalid values to null. No rows are dropped."""
    return readings.withColumn("event_ts", parse_time(_text()))


def drop_invalid_times(readings: DataFrame) -> DataFrame:
    """Parse ``event_ts`` and drop the rows matched by :func:`invalid_times`. Rows with a null ``event_ts`` are kept."""
    parsed = _parse_once(readings).filter(
        col("_time").isNotNull() | col("event_ts").isNull()
    )
    return parsed.withColumn("event_ts", col("_time")).drop("_time")


def filter_keyed_readings(readings: DataFrame) -> DataFrame:
    """Parse ``event_ts`` and keep only readings with a device ID and a valid timestamp."""
    return (
        _parse_once(readings)
        .withColumn("event_ts", col("_time"))
        .drop("_time")
        .filter(has_key())
    )


def invalid_times(readings: DataFrame) -> DataFrame:
    """Return the original rows whose ``event_ts`` is non-null but cannot be parsed."""
    return readings.filter(has_invalid_time())


def has_invalid_time() -> Column:
    return col("event_ts").isNotNull() & parse_time(_text()).isNull()


def find_mistimed_readings(
    readings: DataFrame, also: Column | None = None
) -> DataFrame:
    """Return the original rows whose ``event_ts`` is invalid or outside ``batch_hour``, or that match ``also``."""
    parsed_ts = col("_time")
    start = col("batch_hour")
    is_mistimed = col("event_ts").isNotNull() & ~is_true(
        (parsed_ts >= start) & (parsed_ts < start + hours(1))
    )
    return (
        _parse_once(readings)
        .filter(is_mistimed if also is None else is_mistimed | also)
        .drop("_time")
    )


def add_date_and_hour(readings: DataFrame) -> DataFrame:
    """Add the calendar date and hour of day (0-23) of the parsed ``event_ts``."""
    return readings.withColumns(
        {"event_date": to_date("event_ts"), "event_hour": hour("event_ts")}
    )


def describe_times(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``event_ts`` and add its date, hour, hourly partition key and a ``status``.

    The status is ``missing``, ``valid`` or ``invalid``. With ``strict``, an invalid timestamp fails the job instead.
    """
    raw_ts, parsed_ts = _text(), parse_time(_text())
    if strict:
        parse_error = raise_error(concat(lit("invalid event time: "), raw_ts))
        parsed_ts = when(raw_ts.isNotNull(), coalesce(parsed_ts, parse_error))
    status = (
        when(raw_ts.isNull(), "missing")
        .when(parsed_ts.isNotNull(), "valid")
        .otherwise("invalid")
    )
    parsed = readings.withColumns({"status": status, "event_ts": parsed_ts})
    return add_date_and_hour(parsed).withColumn("hour_key", hour_key("event_ts"))


def _text() -> Column:
    return col("event_ts").cast("string")


def _parse_once(readings: DataFrame) -> DataFrame:
    """Add the parsed ``_time``, using a generator to stop the optimizer from inlining the parse into every filter."""
    return readings.withColumn("_time", explode_outer(array(parse_time(_text()))))
