"""Parse raw CSV lines from config files, each of which has its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    regexp_replace,
    transform,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.csv_fields import unquote_field, split_fields
from dewline.functions.numbers import parse_decimal
from dewline.functions.times import parse_date
from dewline.schemas import CONFIG_HEADER

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_config_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_path, line_no, line_text)`` rows into typed config rows, mapping fields by header name.

    Line 1 of each file is its header, and empty lines are skipped. A line is flagged ``is_malformed`` and gets null
    values if its quoting is invalid, it has more fields than the header, or the header is missing or malformed.
    """
    is_header = col("line_no") == 1
    names = transform(
        split_fields(regexp_replace("line_text", _BYTE_ORDER_MARK, "")),
        lambda f: unquote_field(f),
    )
    headers = (
        lines.filter(is_header)
        .select("file_path", names.alias("names"))
        .select(
            "file_path",
            array_size("names").alias("width"),
            *[
                array_position("names", name).cast("int").alias(f"{name}_at")
                for name in CONFIG_HEADER
            ],
        )
    )
    data_lines = lines.filter(~is_header & (col("line_text") != "")).join(
        headers, "file_path", "left"
    )
    is_valid = is_true(array_size("fields") <= col("width"))
    values = {
        name: when(is_valid, unquote_field(get("fields", col(f"{name}_at") - 1)))
        for name in CONFIG_HEADER
    }
    return data_lines.withColumn("fields", split_fields(col("line_text"))).select(
        "file_path",
        "line_no",
        values["device_id"].alias("device_id"),
        values["device_type"].alias("device_type"),
        parse_decimal(values["scale"]).alias("cal_scale"),
        parse_decimal(values["offset"]).alias("cal_offset"),
        parse_date(values["calibration_date"]).alias("calibration_date"),
        (~is_valid).alias("is_malformed"),
    )
