"""Strict parsing of a single CSV line.

``from_csv`` silently repairs stray quotes and needs the field count in advance, so it can neither detect
malformed lines nor handle files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field is fully quoted, with inner quotes doubled, or has no quotes. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split ``line`` into raw fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`. Return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
