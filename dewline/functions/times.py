"""Wall-clock time arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` are avoided because they convert through the session time
zone, which shifts timestamps that fall in a daylight saving time (DST) gap.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    substr,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from dewline.functions.columns import ColumnOrName, column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def start_of_hour(dt: datetime) -> datetime:
    return as_utc(dt).replace(minute=0, second=0, microsecond=0)


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal, so the value is the same across rows and retries."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp. Return null if invalid.

    Also accepts a ``T`` separator and up to six fractional digits. A plain cast would accept padding, date-only
    strings and time zone suffixes too, so the format is checked first and the cast only validates the calendar date.
    """
    text = column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}[ T]{_TIME_OF_DAY_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date. Return null if invalid."""
    text = column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to whole hours since the Unix epoch, rounding down."""
    return unix_date(to_date(timestamp)) * 24 + F.hour(timestamp)


def from_epoch_hour(number: ColumnOrName) -> Column:
    """Convert an epoch hour from :func:`to_epoch_hour` to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", column(number), time_literal(_EPOCH))


def hour_start(number: int) -> datetime:
    """Convert an epoch hour to a datetime. Python equivalent of :func:`from_epoch_hour`."""
    return _EPOCH + timedelta(hours=number)


def hour_key(timestamp: ColumnOrName, separator: str = "/") -> Column:
    """Format ``timestamp`` as its hourly folder name, ``yyyy-MM-dd/HH``."""
    hour = lpad(F.hour(timestamp).cast("string"), 2, "0")
    return concat(to_date(timestamp).cast("string"), lit(separator), hour)


def parse_hour_key(key: ColumnOrName) -> Column:
    """Parse a key from :func:`hour_key` into the timestamp at the start of that hour. Return null if invalid."""
    key = column(key)
    return parse_time(
        concat(key.substr(1, 10), lit(" "), substr(key, lit(12)), lit(":00:00"))
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours, to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL {count:d} HOURS")


def interval_to_seconds(span: ColumnOrName) -> Column:
    """Convert the interval ``span``, a timestamp difference, to seconds with microsecond precision."""
    return column(span).cast("decimal(18, 6)").cast("double")
