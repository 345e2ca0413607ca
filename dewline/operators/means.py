"""Per-device period and rolling means added to every stored reading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when

from dewline.functions.numbers import finite_or_null, nan_to_null
from dewline.operators.groups import join_summary
from dewline.operators.sequences import Sequences
from dewline.schemas import MEASURE_BY_SUFFIX
from dewline.scratch import materialize_lookup

# Map the output prefix of each pair of period means to its grouping column. The hourly mean groups by
# hour of day, so it combines readings from different dates.
HOURLY = {"hour_avg": "event_hour"}
DAILY = {"day_avg": "event_date"}


def add_means(
    readings: DataFrame,
    order: Sequence[str],
    identity: Sequence[str],
    scope: Sequence[str] = (),
    periods: Mapping[str, str] = HOURLY | DAILY,
    rolling_rows: int | None = 7,
    keep_sorted: bool = False,
    sample: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add means of both calibrated measures, partitioned by device and the ``scope`` columns.

    Adds one pair of means per entry in ``periods``, plus ``rolling_7d_*`` over the last ``rolling_rows`` rows by
    ``order``. Nulls and NaNs are ignored, as are infinities in rolling means, but these rows still count towards
    the frame. Rows without a device or period get null. All means share one shuffle. For ``identity``,
    ``keep_sorted``, ``sample`` and ``tasks``, see :class:`~dewline.operators.sequences.Sequences`.
    """
    # Sorting is fastest when the leading column has high cardinality.
    keys = ["device_id", *scope] if tasks else [*scope, "device_id"]
    series = Sequences(
        readings, keys, order, identity, (rolling_rows or 1) - 1, sample, tasks
    )

    def compute_means(
        df: DataFrame, partition_cols: list[str], ordered_window: WindowSpec
    ) -> DataFrame:
        means = {
            f"{prefix}_{suffix}": when(
                col(period).isNotNull(),
                avg(nan_to_null(measure)).over(
                    Window.partitionBy(*partition_cols, period)
                ),
            )
            for prefix, period in periods.items()
            for suffix, measure in MEASURE_BY_SUFFIX.items()
        }
        if rolling_rows:
            means |= rolling_means(ordered_window, rolling_rows)
        df = df.withColumns(means)
        if series.is_cut and periods:
            df = _with_means_across_slices(df, series, periods)
        has_device_id = col("device_id").isNotNull()
        return df.withColumns(
            {name: when(has_device_id, nan_to_null(name)) for name in means}
        )

    return series.look_back(compute_means, keep_sorted)


def rolling_means(ordered_window: WindowSpec, rolling_rows: int) -> dict[str, Column]:
    """Build the ``rolling_7d_*`` mean expressions over the last ``rolling_rows`` rows of ``ordered_window``."""
    rolling_window = ordered_window.rowsBetween(1 - rolling_rows, 0)
    return {
        f"rolling_7d_{suffix}": avg(finite_or_null(measure)).over(rolling_window)
        for suffix, measure in MEASURE_BY_SUFFIX.items()
    }


def _with_means_across_slices(
    df: DataFrame, series: Sequences, periods: Mapping[str, str]
) -> DataFrame:
    """Recompute period means for skewed devices that were split into slices, as each window covered only one slice."""
    group_cols = [*series.keys, *periods.values()]
    totals = (
        series.cut_rows()
        .groupBy(*group_cols)
        .agg(
            *[
                F.sum(nan_to_null(measure)).alias(f"sum_{suffix}")
                for suffix, measure in MEASURE_BY_SUFFIX.items()
            ],
            *[
                count(nan_to_null(measure)).alias(f"count_{suffix}")
                for suffix, measure in MEASURE_BY_SUFFIX.items()
            ],
        )
    )
    means = {}
    for prefix, period in periods.items():
        window = Window.partitionBy(*series.keys, period)
        for suffix in MEASURE_BY_SUFFIX:
            mean = try_divide(
                F.sum(f"sum_{suffix}").over(window),
                F.sum(f"count_{suffix}").over(window),
            )
            means[f"{prefix}_{suffix}"] = when(col(period).isNotNull(), mean)
    lookup = totals.select(
        *group_cols,
        struct(*[mean.alias(name) for name, mean in means.items()]).alias("_whole"),
    )
    corrected = col("_whole")
    return (
        join_summary(df, materialize_lookup(lookup), group_cols)
        .withColumns(
            {
                name: when(corrected.isNull(), col(name)).otherwise(corrected[name])
                for name in means
            }
        )
        .drop("_whole")
    )
