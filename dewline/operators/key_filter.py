"""Rule out rows whose keys cannot appear in a lookup DataFrame, without shuffling those rows.

The lookup keys go into a Bloom filter whose size is bounded regardless of key count. It has no false negatives,
but the false positive rate grows with the number of keys, so it must be followed by an exact join.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from dewline.functions.columns import is_true
from dewline.functions.readings import has_key
from dewline.schemas import KEY

MAY_MATCH = "_may_match"

_WORDS = 2_000_000
_BITS_PER_KEY = 4


def mark_possible_matches(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``MAY_MATCH``, which is true for every row whose full key is in ``lookup`` and for some false positives."""
    key_hash = xxhash64(*KEY)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _WORDS
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = (
        lookup.filter(has_key())
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(
            MAY_MATCH, has_key() & is_true(col("_bits").bitwiseAND(bitmask) == bitmask)
        )
        .drop("_word", "_bits")
    )


def transform_possible_matches(
    rows: DataFrame, lookup: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to rows whose key may be in ``lookup``. Other rows are kept unchanged and bypass its shuffles."""
    marked = mark_possible_matches(rows, lookup)
    may_match = col(MAY_MATCH)
    return (
        marked.filter(~may_match)
        .drop(MAY_MATCH)
        .unionByName(func(marked.filter(may_match).drop(MAY_MATCH)))
    )


def filter_possible_matches(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return all rows whose full key is in ``lookup``, plus any false positives."""
    return mark_possible_matches(rows, lookup).filter(MAY_MATCH).drop(MAY_MATCH)
