"""Test the string parsers against independent Python reference implementations. Malformed inputs are synthetic."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from dewline.functions.csv_fields import unquote_field, split_fields
from dewline.functions.numbers import parse_measure
from dewline.functions.paths import (
    hour_of_path,
    hour_of_uri,
    hourly_file,
    hourly_file_path,
)
from dewline.functions.times import (
    from_epoch_hour,
    to_epoch_hour,
    parse_time,
    interval_to_seconds,
    time_literal,
)
from dewline.operators.event_times import describe_times
from tests.helpers import at, create_df
from tests.odd_tables import EDGE_CASE_TIMESTAMPS, NUMERIC_STRINGS

bulk_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def apply_column_function(
    spark, column_fn, inputs: list, data_type: str = "string"
) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@bulk_settings
@given(
    st.lists(st.tuples(st.datetimes(), st.sampled_from(" T")), min_size=30, max_size=30)
)
def test_parse_time_round_trips_valid_timestamps(spark, cases):
    assert apply_column_function(
        spark, parse_time, [ts.isoformat(separator) for ts, separator in cases]
    ) == [ts for ts, _ in cases]


def test_parse_time_accepts_only_exact_format(spark):
    accepted = {
        text: ts
        for text, ts in zip(
            EDGE_CASE_TIMESTAMPS,
            apply_column_function(spark, parse_time, EDGE_CASE_TIMESTAMPS),
        )
        if ts
    }
    assert accepted == {
        "2025-03-09 02:00:00.000": at(9, 2),
        "0001-01-09 00:00:00": datetime(1, 1, 9),
        "1582-10-10 12:00:00": datetime(1582, 10, 10, 12),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "9999-12-20T23:59:59.999999": datetime(9999, 12, 20, 23, 59, 59, 999_999),
    }


def test_strict_parsing_raises_on_invalid_timestamps_but_allows_nulls(spark):
    valid_or_null_df = create_df(
        spark, "event_ts string", [("2025-03-09 02:00:00",), (None,)]
    )
    assert [
        row.status for row in describe_times(valid_or_null_df, strict=True).collect()
    ] == ["valid", "missing"]
    with pytest.raises(PySparkException, match="invalid event time: x"):
        describe_times(
            create_df(spark, "event_ts string", [("x",)]), strict=True
        ).collect()


def test_hour_arithmetic_ignores_daylight_saving(spark):
    timestamps = [at(9, 1, 59), at(9, 2, 30), datetime(1969, 12, 31, 23, 30)]
    hour_starts = [ts.replace(minute=0) for ts in timestamps]
    assert (
        apply_column_function(
            spark,
            lambda ts: from_epoch_hour(to_epoch_hour(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == hour_starts
    )
    assert apply_column_function(
        spark,
        lambda ts: interval_to_seconds(ts - time_literal(at(9, 1))),
        [at(9, 3)],
        "timestamp_ntz",
    ) == [7200.0]


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_ts = (
        at(9, 2)
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=5, minutes=30)))
    )
    assert spark.range(1).select(time_literal(aware_ts)).first()[0] == at(9, 2)


def test_hour_to_path_conversion_round_trips(spark):
    hours = [at(9, 2), datetime(987, 1, 1, 23)]
    paths = [hourly_file(hour) for hour in hours]
    assert paths[0] == "raw/telemetry/2025-03-09/02/telemetry.parquet"
    assert (
        apply_column_function(spark, hourly_file_path, hours, "timestamp_ntz") == paths
    )
    assert apply_column_function(spark, hour_of_path, paths) == hours
    assert (
        apply_column_function(
            spark,
            hour_of_uri,
            [f"file:/raw/telemetry/x/{path}/part-1.parquet" for path in paths],
        )
        == hours
    )


def reference_parse_measurement(text: str | None) -> float | None:
    try:
        number = float(text) if text.isascii() and "_" not in text else math.nan
    except (AttributeError, ValueError):
        return None
    return None if math.isnan(number) else number


@bulk_settings
@given(
    st.lists(st.text("0123456789+-.eE \tinfd", max_size=6), min_size=60, max_size=60)
)
def test_parse_measure_matches_python_reference(spark, texts):
    texts = texts + NUMERIC_STRINGS
    assert apply_column_function(spark, parse_measure, texts) == [
        reference_parse_measurement(text) for text in texts
    ]


def reference_parse_fields(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


@bulk_settings
@given(st.lists(st.text('a,"" é', max_size=9), min_size=80, max_size=80))
def test_csv_parsing_matches_python_reference(spark, lines):
    parsed_fields = apply_column_function(
        spark,
        lambda line: transform(split_fields(line), lambda field: unquote_field(field)),
        lines,
    )
    assert parsed_fields == [reference_parse_fields(line) for line in lines]
