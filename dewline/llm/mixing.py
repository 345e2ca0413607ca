"""Mixing sources to target weights by thresholds on a hash.

Every document has a fixed pseudo-random position. A source is taken whole as often as its target allows, and then once
more up to a threshold position. Histograms of words by position find that threshold, so no document is ever sorted.
Under one seed, the mix for a smaller budget is contained in the mix for any larger one. Only built-in functions run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dewline.llm.tables import WORD_PATTERN, unwrap_row, wrap_row
from dewline.scratch import materialize_lookup, materialize

WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2

_POSITION_BITS = 60
_BUCKET_BITS = 12


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The ``doc_id``, ``source``, ``size`` in words and ``position`` of each row. A null text has no words.

    This is the only pass over the texts that planning needs. Rows with the same id and text share a position, and so
    are taken equally often.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), _position(seed))
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """A ``weight`` for each ``source``: ``cycle``, repeated over the sources in code point order with null last."""
    number = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", get(weights, number % len(cycle)))
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """For each source in the measured ``sizes``: its ``source_size``, ``target``, whole ``epochs`` and ``threshold``.

    The targets share ``budget`` times all words by the ``weight`` of each ``source``. None exceeds ``max_epochs`` times
    its source; what that cuts off is shared among the others. The words taken from a source miss its target, rounded to
    a word, by at most half of the words at one position. Null is a source like any other. A source without a positive
    weight gets nothing, and the weights of one that is listed twice add up.
    """
    totals = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    shares = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = materialize(
        _with_targets(totals.join(shares, "key", "left"), budget, max_epochs)
    )
    plan = targets.join(_compute_thresholds(sizes, targets), "key", "left").fillna(
        {"threshold": 0}
    )
    return materialize_lookup(
        plan.select("key", "source_size", "target", "epochs", "threshold")
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The measured ``sizes`` beside the plan for their source, and how many ``copies`` of each the mix takes."""
    copies = col("epochs") + (col("position") < col("threshold")).cast("int")
    return (
        sizes.select("*", _source_key())
        .join(plan, "key")
        .withColumn("copies", copies)
        .drop("key")
    )


def sample_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` once for every ``epoch``, from 1, that takes it.

    ``seed`` is the one that the documents were measured with. An input column ``epoch`` is replaced.
    """
    taken = count_copies(
        docs.select(wrap_row(), "source", _position(seed)), plan
    ).filter(col("copies") > 0)
    repeated = taken.select("row", explode(sequence(lit(1), "copies")).alias("epoch"))
    return unwrap_row(repeated, epoch=col("epoch"))


def _position(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _POSITION_BITS
    ).alias("position")


def _source_key() -> Column:
    """The source inside a struct, where null equals null."""
    return struct("source").alias("key")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Share out the budget without iterating. The windows see one row per source.

    Sources fill up in the order of capacity per weight. Supposing that all before a given one are full leaves some
    number of words per weight for the rest. No such guess is too high and one is right, so the greatest is the answer.
    """
    weight = greatest("weight", lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    everything = Window.partitionBy()
    filling = Window.orderBy(try_divide(capacity, weight), "key")
    full = (
        F.sum(capacity).over(filling.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    full_weight = (
        F.sum(weight).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    words = F.sum("source_size").over(everything) * float(budget)
    guesses = sources.withColumn(
        "level", try_divide(words - full, F.sum(weight).over(everything) - full_weight)
    )
    targets = guesses.withColumn(
        "target",
        least(capacity.cast("double"), F.max("level").over(everything) * weight),
    )
    return targets.withColumn(
        "epochs", floor(col("target") / greatest("source_size", lit(1))).cast("int")
    )


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The position at which the last, partial epoch of each source ends. Sources without one get no row.

    Each pass splits the bucket in which the words run out into 4,096 smaller ones, until it holds a single position.
    """
    filled = sizes.filter(col("size") > 0).select(_source_key(), "position", "size")
    wanted = (
        F.round(col("target") - col("epochs") * col("source_size"))
        .cast("long")
        .alias("wanted")
    )
    whole_range = lit(0).alias("first"), lit(1 << _POSITION_BITS).alias("last")
    boundary = materialize_lookup(
        targets.select("key", wanted, *whole_range).filter(col("wanted") > 0)
    )
    before = F.sum("words").over(Window.partitionBy("key").orderBy("first")) - col(
        "words"
    )
    for shift in range(_POSITION_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        inside = filled.join(boundary, "key").filter(
            col("position").between(col("first"), col("last"))
        )
        histogram = inside.groupBy(
            "key", "wanted", shiftright("position", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        remaining = histogram.withColumn("wanted", col("wanted") - before).drop(
            "bucket"
        )
        boundary = materialize_lookup(
            remaining.filter(col("wanted").between(1, col("words")))
        )
        if boundary.filter(col("first") < col("last")).isEmpty():
            break
    nearer_with_it = 2 * col("wanted") >= col("words")
    return boundary.select(
        "key", (col("first") + nearer_with_it.cast("int")).alias("threshold")
    )
