"""Per-key operations that stay parallel under data skew.

A window sends all rows for a key to one task. These functions use aggregations instead, which combine rows
map-side, and join the result back in a way that lets adaptive query execution (AQE) split a hot key.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    max_by,
    min_by,
    row_number,
    struct,
)

from dewline.functions.columns import ColumnOrName, column


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a per-key ``summary`` using null-safe equality, with ``where`` as an additional join condition.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on
    its partitioning. A plain equi-join would share partitioning with any upstream or downstream aggregation on the
    same keys. The null-safe comparison hashes the keys differently, so the join remains eligible for splitting.
    """
    key_aliases = {key: f"_summary_{i}" for i, key in enumerate(keys)}
    key_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    condition = reduce(
        and_, key_conditions if where is None else [*key_conditions, where]
    )
    return df.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), plus any aggregates in ``totals``."""
    return _pick_per_key(max_by, df, keys, order, totals)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _pick_per_key(min_by, df, keys, order, ())


def last_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows per key by ``order`` (nulls sort last).

    This window is safe under skew because Spark applies the ``row_number`` limit in every task before the shuffle.
    """
    reverse_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_first, order))
    )
    return (
        df.withColumn("_place", reverse_rank)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*[column(name) for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order)).alias("_row"), *totals
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])
