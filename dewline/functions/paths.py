"""Build and parse file paths relative to the landing zone root."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    substring_index,
    timestamp_add,
    when,
)

from dewline.functions.columns import ColumnOrName, column
from dewline.functions.times import parse_hour_key, hour_key

READINGS_FOLDER = "raw/telemetry"
READINGS_FILE = "telemetry.parquet"
CONFIG_FOLDER = "raw/config"
CONFIG_FILE = "devices.csv"
# Appended to a multipart upload's name to form the marker file that signals all parts have landed.
COMPLETION_MARKER = ".complete"

_HOURLY_FILE_PATTERN = rf"{READINGS_FOLDER}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[0-9]{{2}})/\Q{READINGS_FILE}\E"


def hourly_file(hour: datetime) -> str:
    """Return the relative file path for readings that landed in ``hour``."""
    return (
        f"{READINGS_FOLDER}/{hour.date().isoformat()}/{hour.hour:02d}/{READINGS_FILE}"
    )


def hourly_file_path(hour: ColumnOrName) -> Column:
    """Column expression equivalent of :func:`hourly_file`."""
    return concat(lit(f"{READINGS_FOLDER}/"), hour_key(hour), lit(f"/{READINGS_FILE}"))


def config_file(snapshot_date: date) -> str:
    """Return the relative path of the config snapshot for ``snapshot_date``."""
    return f"{CONFIG_FOLDER}/{snapshot_date.isoformat()}/{CONFIG_FILE}"


def config_file_path(snapshot_date: ColumnOrName) -> Column:
    """Column expression equivalent of :func:`config_file`."""
    return concat(
        lit(f"{CONFIG_FOLDER}/"),
        column(snapshot_date).cast("string"),
        lit(f"/{CONFIG_FILE}"),
    )


def hour_of_path(path: ColumnOrName) -> Column:
    """Extract the batch hour from an hourly file's relative path. Return null unless the path matches exactly."""
    return parse_hour_key(regexp_extract(path, rf"\A{_HOURLY_FILE_PATTERN}\z", 1))


def hour_of_uri(uri: ColumnOrName) -> Column:
    """Extract the batch hour from the full URI of an hourly file or one of its parts, or return null.

    Avoids regular expressions because it is evaluated for every row.
    """
    suffix = substring_index(uri, f"/{READINGS_FOLDER}/", -1)
    file_date = suffix.substr(1, 10).try_cast("date")
    hour = suffix.substr(12, 2).try_cast("int")
    is_hourly = suffix.substr(14, len(READINGS_FILE) + 2).isin(
        f"/{READINGS_FILE}", f"/{READINGS_FILE}/"
    )
    return when(
        is_hourly & hour.between(0, 23),
        timestamp_add("HOUR", hour, file_date.cast("timestamp_ntz")),
    )
