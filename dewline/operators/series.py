"""Per-device time series operators.

Most functions here first aggregate the readings to one row per device and clock hour. That limits each device
to 8,784 rows a year regardless of its volume, so windows can safely be partitioned by device.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from dewline.functions.numbers import finite_or_null
from dewline.functions.readings import has_key, is_plausible_temperature
from dewline.functions.times import from_epoch_hour, to_epoch_hour, hours
from dewline.operators.fleet import unpivot_measures
from dewline.operators.sequences import Sequences
from dewline.schemas import KEY, MEASURE_BY_SUFFIX
from dewline.scratch import materialize

# Smoothing weights are rescaled in spans of this many half-lives. A factor of 2**500 is far from overflowing,
# and the weight of values more than one span old is negligible at double precision.
_HALF_LIVES_PER_SPAN = 500


def hourly_temperatures(stored_df: DataFrame) -> DataFrame:
    """Compute ``avg_temp``, the mean of the plausible temperatures, per device and epoch ``hour``."""
    return (
        stored_df.filter(has_key() & is_plausible_temperature())
        .groupBy("device_id", to_epoch_hour("event_ts").alias("hour"))
        .agg(avg("calibrated_temperature").alias("avg_temp"))
    )


def trailing_means(stored_df: DataFrame, window_hours: int = 7 * 24) -> DataFrame:
    """Compute the row count and means of finite values over the trailing ``window_hours``, per device and timestamp.

    Both bounds are inclusive. A sliding frame would re-aggregate the whole window for every row. Instead, time is
    split into window-sized blocks, so each window is a suffix sum of one block plus a prefix sum of the next. A copy
    of each reading, shifted forward by one window, supplies the suffix sum. Nothing is subtracted, so an extreme
    outlier cannot affect the precision of later windows.
    """
    aggs = {"rows": count("*")}
    for suffix, measure in MEASURE_BY_SUFFIX.items():
        aggs |= {
            f"sum_{suffix}": F.sum(finite_or_null(measure)),
            f"count_{suffix}": count(finite_or_null(measure)),
        }
    is_original = col("own")
    expanded_df = (
        stored_df.filter(has_key())
        .groupBy(*KEY)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .withColumn("own", explode(lit([False, True])))
        .withColumn(
            "at",
            when(is_original, col("event_ts")).otherwise(
                col("event_ts") + hours(window_hours)
            ),
        )
        .withColumn("block", floor(to_epoch_hour("at") / window_hours))
    )
    # A shifted copy with the same timestamp as a reading is inside that reading's window, so it must sort after it.
    blocks = Sequences(
        expanded_df.withColumn("copy", ~is_original),
        ["device_id", "block"],
        ["at", "copy"],
        identity=KEY,
    )
    sums_df = blocks.with_sums(
        so_far={f"recent_{name}": when(is_original, col(name)) for name in aggs},
        from_here={f"older_{name}": when(~is_original, col(name)) for name in aggs},
    )
    totals = {name: col(f"recent_{name}") + col(f"older_{name}") for name in aggs}
    return sums_df.filter(is_original).select(
        *KEY,
        totals["rows"].alias("window_rows"),
        *[
            try_divide(totals[f"sum_{s}"], totals[f"count_{s}"]).alias(f"mean_7d_{s}")
            for s in MEASURE_BY_SUFFIX
        ],
    )


def resample_hourly(stored_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample to hourly means per device and measure.

    Missing hours are linearly interpolated between observations at most ``max_gap_hours`` apart.
    """
    hourly_df = (
        unpivot_measures(stored_df.filter(has_key()), KEY)
        .groupBy("device_id", "measure", to_epoch_hour("event_ts").alias("hour"))
        .agg(avg("value").alias("mean"), count("*").alias("readings"))
    )
    window = Window.partitionBy("device_id", "measure").orderBy("hour")
    gap, step = col("gap"), col("step")
    is_filled = step > 0
    interpolated_value = col("mean") + (col("next_mean") - col("mean")) * step / gap
    return (
        hourly_df.withColumns(
            {
                "gap": lead("hour").over(window) - col("hour"),
                "next_mean": lead("mean").over(window),
            }
        )
        .withColumn(
            "step",
            explode(sequence(lit(0), when(gap <= max_gap_hours, gap - 1).otherwise(0))),
        )
        .select(
            "device_id",
            "measure",
            from_epoch_hour(col("hour") + step).alias("hour_start"),
            when(is_filled, interpolated_value)
            .otherwise(col("mean"))
            .alias("hour_value"),
            when(is_filled, 0).otherwise(col("readings")).alias("readings"),
            is_filled.alias("is_filled"),
        )
    )


def smooth_temperatures(
    stored_df: DataFrame, half_life_hours: float = 6.0
) -> DataFrame:
    """Exponentially smooth hourly temperatures, decaying weights by elapsed time rather than row count.

    The recurrence expands to a weighted sum: each hour starts with a weight of one minus the decay factor since the
    previous observation, and decays from there. Scaling every term to the start of a span makes this a running sum.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour")
    running_window = device_window.rowsBetween(Window.unboundedPreceding, 0)
    half_lives = col("hour") / half_life_hours
    decay_factor = F.pow(
        0.5, (col("hour") - lag("hour").over(device_window)) / half_life_hours
    )
    scaled_df = (
        hourly_temperatures(stored_df)
        .withColumn("span", floor(half_lives / _HALF_LIVES_PER_SPAN))
        .withColumn(
            "entering", (1 - coalesce(decay_factor, lit(0.0))) * col("avg_temp")
        )
        .withColumn(
            "hours_in",
            col("hour") - col("span") * (_HALF_LIVES_PER_SPAN * half_life_hours),
        )
        .withColumn("scale", F.pow(2.0, col("hours_in") / half_life_hours))
    )
    span_window = Window.partitionBy("device_id", "span").orderBy("hour")
    span_gap = col("span") - lag("span").over(device_window)
    carryover = when(
        span_gap > 0,
        lag("running").over(device_window)
        * F.pow(0.5, span_gap * _HALF_LIVES_PER_SPAN),
    )
    return (
        scaled_df.withColumn(
            "running", F.sum(col("entering") * col("scale")).over(span_window)
        )
        .withColumn("handed_over", carryover)
        .withColumn(
            "carried",
            coalesce(
                last("handed_over", ignorenulls=True).over(running_window), lit(0.0)
            ),
        )
        .select(
            "device_id",
            from_epoch_hour("hour").alias("hour_start"),
            "avg_temp",
            ((col("carried") + col("running")) / col("scale")).alias("smoothed_temp"),
        )
    )


def level_shift_alarms(
    stored_df: DataFrame,
    slack: float = 1.0,
    threshold: float = 10.000001,
    hours_per_pass: int = 10_000,
) -> DataFrame:
    """Detect level shifts with a two-sided CUSUM on day-over-day differences in hourly temperature.

    Differences beyond ``slack`` degrees accumulate until a sum exceeds ``threshold``, which raises an alarm and resets
    both sums. The reset makes this inherently sequential, so it is a fold over an array of each device's hours. Arrays
    hold at most ``hours_per_pass`` entries; longer histories take multiple passes, each resuming from the prior state.
    """
    window = Window.partitionBy("device_id").orderBy("hour")
    chunks_df = materialize(
        hourly_temperatures(stored_df)
        .withColumn(
            "change",
            col("avg_temp") - F.max("avg_temp").over(window.rangeBetween(-24, -24)),
        )
        .filter(col("change").isNotNull())
        .withColumn("stretch", floor((row_number().over(window) - 1) / hours_per_pass))
        .groupBy("device_id", "stretch")
        .agg(sort_array(collect_list(struct("hour", "change"))).alias("changes"))
    )
    initial_state = {"up": lit(0.0), "down": lit(0.0), "raised": lit(0)}
    pass_dfs = [
        _accumulate_cusum(
            chunks_df.filter(col("stretch") == 0).withColumns(initial_state),
            slack,
            threshold,
        )
    ]
    for chunk_index in range(1, (chunks_df.agg(F.max("stretch")).first()[0] or 0) + 1):
        pass_dfs[-1] = materialize(pass_dfs[-1])
        state_df = (
            pass_dfs[-1]
            .withColumn("raised", col("raised") + size("alarms"))
            .drop("alarms")
        )
        next_chunk_df = chunks_df.filter(col("stretch") == chunk_index).join(
            state_df, "device_id"
        )
        pass_dfs.append(_accumulate_cusum(next_chunk_df, slack, threshold))

    alarms_df = reduce(DataFrame.unionByName, pass_dfs).select(
        "device_id", "raised", posexplode_outer("alarms")
    )
    return alarms_df.filter(col("pos").isNotNull()).select(
        "device_id",
        from_epoch_hour(col("col.hour")).alias("hour_start"),
        (col("raised") + col("pos") + 1).alias("alarm_no"),
        when(col("col.up") > threshold, "up").otherwise("down").alias("direction"),
        greatest("col.up", "col.down").alias("excess_sum"),
    )


def _accumulate_cusum(
    chunks_df: DataFrame, slack: float, threshold: float
) -> DataFrame:
    """Fold each device's ``changes`` into its ``up`` and ``down`` CUSUM sums, collecting any ``alarms`` raised."""
    zero = lit(0.0)

    def build_state(up: Column, down: Column, alarms: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def update_state(acc: Column, point: Column) -> Column:
        up = greatest(zero, acc["up"] + point["change"] - slack)
        down = greatest(zero, acc["down"] - point["change"] - slack)
        alarm = struct(point["hour"].alias("hour"), up.alias("up"), down.alias("down"))
        reset = build_state(zero, zero, concat(acc["alarms"], array(alarm)))
        return when((up > threshold) | (down > threshold), reset).otherwise(
            build_state(up, down, acc["alarms"])
        )

    initial = build_state(
        col("up"),
        col("down"),
        array().cast("array<struct<hour: int, up: double, down: double>>"),
    )
    return chunks_df.withColumn(
        "end", aggregate("changes", initial, update_state)
    ).select("device_id", "raised", "end.*")
