"""Per-device baseline mean and standard deviation, computed by sigma clipping.

Clipping only trims the two tails, so the retained values of a series can be summarized by a small state struct:
their min, max, count, mean and sum of squared deviations, plus the number of passes that removed values.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.numbers import nan_to_null
from dewline.operators.fleet import unpivot_measures
from dewline.operators.groups import join_summary
from dewline.operators.order_statistics import COUNT_COLUMN, value_counts
from dewline.scratch import materialize_lookup, materialize

_SERIES_KEYS = ["device_id", "measure"]
# Prevents floating-point error from clipping values of a constant series.
_TOLERANCE = 1e-9


def clipped_baselines(
    stored: DataFrame, sigmas: float = 3.0, max_array_values: int = 50_000
) -> DataFrame:
    """Per device and measure, drop values over ``sigmas`` standard deviations from the mean until convergence.

    Series with at most ``max_array_values`` distinct values are clipped within a single array-valued row. Longer
    series stay distributed and need one Spark job per pass. Both paths give the same result.
    """
    values = unpivot_measures(
        stored.filter(col("device_id").isNotNull()), ["device_id"]
    )
    counts = materialize(value_counts(values, _SERIES_KEYS, "value"))
    long_series = materialize_lookup(
        counts.groupBy(*_SERIES_KEYS).count().filter(col("count") > max_array_values)
    )
    clipped = _clip_in_arrays(
        join_summary(counts, long_series, _SERIES_KEYS, "left_anti"), sigmas
    )
    if not long_series.isEmpty():
        long_values = materialize(
            join_summary(values, long_series, _SERIES_KEYS, "left_semi")
        )
        clipped = clipped.unionByName(_clip_across_tasks(long_values, sigmas))
    state = col("state")
    return clipped.select(
        *_SERIES_KEYS,
        state["kept"].alias("values_kept"),
        (col("total") - state["kept"]).alias("values_dropped"),
        state["passes"].alias("rounds"),
        state["mean"].alias("baseline_mean"),
        _stddev(state).alias("baseline_stddev"),
    )


def _clip_in_arrays(counts: DataFrame, sigmas: float) -> DataFrame:
    def clip_once(prev_state: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return when(
                _is_inlier(entry["value"], prev_state, sigmas),
                _welford_update(acc, entry),
            ).otherwise(acc)

        return aggregate(
            "values",
            _make_state(low=math.inf, high=-math.inf, passes=prev_state["passes"] + 1),
            accumulate,
        )

    # Every pass except the last removes a value, so one iteration per value is always enough.
    final_state = aggregate(
        "values",
        _make_state(),
        lambda state, _: when(
            _needs_another_pass(state, sigmas), clip_once(state)
        ).otherwise(state),
    )
    series = counts.groupBy(*_SERIES_KEYS).agg(
        F.sum(COUNT_COLUMN).alias("total"),
        collect_list(struct("value", COUNT_COLUMN)).alias("values"),
    )
    return series.select(*_SERIES_KEYS, "total", final_state.alias("state"))


def _clip_across_tasks(values: DataFrame, sigmas: float) -> DataFrame:
    value, state = col("value"), col("state")
    needs_pass = _needs_another_pass(state, sigmas)
    next_state = _make_state(
        low=F.min(value),
        high=F.max(value),
        kept=count(value),
        mean=avg(value),
        squares=var_pop(value) * count(value),
        passes=F.max(state["passes"]) + 1,
    )
    series = materialize(
        values.groupBy(*_SERIES_KEYS).agg(
            count("*").alias("total"), _make_state().alias("state")
        )
    )
    while not series.filter(needs_pass).isEmpty():
        inliers = join_summary(
            values,
            series.filter(needs_pass),
            _SERIES_KEYS,
            "inner",
            _is_inlier(value, state, sigmas),
        )
        updated = inliers.groupBy(*_SERIES_KEYS, "total").agg(next_state.alias("state"))
        series = materialize(series.filter(~needs_pass).unionByName(updated))
    return series


def _make_state(
    low=-math.inf, high=math.inf, kept=0, mean=0.0, squares=0.0, passes=-1
) -> Column:
    """Build the state struct. Defaults give the state before the first pass, which only computes statistics."""
    fields = {
        "low": low,
        "high": high,
        "kept": lit(kept).cast("long"),
        "mean": mean,
        "squares": squares,
    }
    return struct(
        *[lit(value).alias(name) for name, value in fields.items()],
        lit(passes).alias("passes"),
    )


def _welford_update(state: Column, entry: Column) -> Column:
    """Add a value, weighted by its count, to ``state`` using Welford's algorithm."""
    value = entry["value"]
    weight = entry[COUNT_COLUMN]
    new_count = state["kept"] + weight
    delta = value - state["mean"]
    return _make_state(
        low=least(state["low"], value),
        high=greatest(state["high"], value),
        kept=new_count,
        mean=state["mean"] + delta * (weight / new_count),
        squares=state["squares"] + (weight / new_count) * state["kept"] * delta * delta,
        passes=state["passes"],
    )


def _stddev(state: Column) -> Column:
    return when(state["kept"] > 1, sqrt(state["squares"] / (state["kept"] - 1)))


def _is_inlier(value: Column, state: Column, sigmas: float) -> Column:
    is_outlier = (
        nan_to_null(F.abs(value - state["mean"])) > sigmas * _stddev(state) + _TOLERANCE
    )
    return value.between(state["low"], state["high"]) & ~is_true(is_outlier)


def _needs_another_pass(state: Column, sigmas: float) -> Column:
    return (
        (state["passes"] < 0)
        | ~_is_inlier(state["low"], state, sigmas)
        | ~_is_inlier(state["high"], state, sigmas)
    )
