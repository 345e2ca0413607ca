"""Exact medians and percentiles.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module counts values
first and then ranks them with a running sum, which can spill to disk and splits oversized groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from dewline.operators.sequences import Sequences

COUNT_COLUMN = "copies"


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count each distinct non-null value per group as ``copies``, summing the ``weight`` column if given."""
    count_expr = F.sum(weight) if weight else count("*")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count_expr.alias(COUNT_COLUMN))
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Rank the :func:`value_counts` of ``df`` for use with :func:`discrete_percentile` and :func:`median`."""
    return rank_counts(value_counts(df, keys, value_col, weight), keys, value_col)


def rank_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Add the cumulative count (``last_rank``) and the group ``total`` to value counts."""
    ordered_counts = Sequences(counts, keys, [value_col], identity)
    return ordered_counts.with_sums(
        so_far={"last_rank": col(COUNT_COLUMN)}, overall={"total": col(COUNT_COLUMN)}
    )


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return the value at rank ``ceil(percent * n / 100)`` among n ranked values."""
    return _value_at_rank(value_col, expr(f"(total * {percent:d} + 99) div 100"))


def median(value_col: str) -> Column:
    """Return the middle ranked value, or the mean of the middle two for an even count."""
    return (
        discrete_percentile(value_col, 50) / 2
        + _value_at_rank(value_col, expr("total div 2 + 1")) / 2
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(when(col("last_rank") >= rank, col(value_col)))
