"""Small helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks. A Column is returned unchanged."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))
