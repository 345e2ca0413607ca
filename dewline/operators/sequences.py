"""Exact, skew-resistant window functions over ordered groups.

Spark evaluates a window partition in a single task, and adaptive execution cannot split it, so one hot key can
stall a whole job. :class:`Sequences` estimates group sizes first and uses plain windows if there is no skew.
Otherwise it splits the skewed groups into consecutive *slices*, evaluates the window per slice, and corrects
the results across slice boundaries:

* lookback functions see overlap rows copied from the preceding slice;
* running sums are offset by the totals of the other slices;
* runs of equal values that span a boundary are merged afterwards.

Sampling only determines the boundaries. Every row is processed, and results do not depend on the boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dewline.functions.columns import is_true
from dewline.operators.groups import join_summary
from dewline.scratch import materialize_lookup

# Session setting for the minimum slice size. Nothing is split unless some group has at least twice as many rows.
MIN_SLICE_ROWS_SETTING = "spark.dewline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
# Slice size grows with the input, which caps the boundary table at about this many entries.
MAX_SLICES = 50_000
_SLICES_PER_PARTITION = 2
_SAMPLES_PER_SLICE = 128

TASK_COLUMN = "_task"
_SLICE_COLUMN = "_slice"
_BOUNDARIES_COLUMN = "_cuts"
_OVERLAP_COLUMN = "_borrowed"

# A per-run aggregate function and its input column. The function must be able to merge its own partial results.
RunMeasure = tuple[Callable[[str], Column], Column]


class Sequences:
    """Window operations on ``rows``, grouped by ``keys`` and sorted by ``order`` ascending with nulls last.

    ``identity`` lists columns that identify a row within its group, by default the keys and order. Sampling hashes
    them, so a plain ID column lets Spark push the filter down to the scan, below any parsing or joins. ``reach`` is
    the number of preceding rows that :meth:`look_back` needs. The constructor runs a small sampling job, which
    reads ``sample`` instead of ``rows`` if provided. ``sample`` must include every row matching :func:`is_sampled`.
    Set ``tasks`` to the partition count if the rows are already partitioned by ``TASK_COLUMN`` with each group in a
    single partition. They are then reshuffled only if a group has to be split.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] | None = None,
        reach: int = 0,
        sample: DataFrame | None = None,
        tasks: int | None = None,
    ):
        self.rows = rows
        self._tasks = tasks
        self._sampled = rows if sample is None else sample
        self.keys = list(keys)
        self.order = list(order)
        self._identity = list(identity or [*keys, *order])
        self._reach = reach
        self._cuts: DataFrame | None = None
        self._search_steps = 0
        self._plan_cuts()

    @property
    def is_cut(self) -> bool:
        """Whether any group is too large for one task."""
        return self._cuts is not None

    def cut_rows(self) -> DataFrame:
        """Return the rows of the split groups, plus those of any group whose key hash collides with theirs.

        Unlike a semi-join, a filter on these hashes (at most ``MAX_SLICES``) is pushed down below parsing and joins.
        """
        if not self.keys:
            return self.rows
        key_hash = xxhash64(*self.keys)
        return self.rows.filter(
            key_hash.isin([row[0] for row in self._cuts.select(key_hash).collect()])
        )

    def look_back(
        self,
        compute: Callable[[DataFrame, list[str], WindowSpec], DataFrame],
        keep_sorted: bool = False,
    ) -> DataFrame:
        """Apply ``compute(rows, partition_cols, window)``, which may read at most ``reach`` preceding rows.

        ``window`` is partitioned by ``partition_cols``; windows partitioned by a superset of them reuse its
        shuffle. ``keep_sorted`` uses range partitioning, so the result is sorted by the key and order columns.
        """
        rows = self._sliced(self.rows, lead_in=self._reach > 0)
        rows = (
            rows.repartitionByRange(*map(asc_nulls_last, self._partition))
            if keep_sorted
            else self._spread(rows)
        )
        result_df = compute(rows, self._partition, self._window())
        if _OVERLAP_COLUMN in rows.columns:
            result_df = result_df.filter(~col(_OVERLAP_COLUMN))
        if keep_sorted:
            result_df = result_df.sortWithinPartitions(
                *map(asc_nulls_last, [*self._partition, *self.order])
            )
        return result_df.drop(_SLICE_COLUMN, _OVERLAP_COLUMN)

    def with_previous(self, lag_columns: Mapping[str, str]) -> DataFrame:
        """Add the previous row's values. ``lag_columns`` maps output to source columns. Requires ``reach >= 1``."""
        if self._reach < 1:
            raise ValueError("looking at the previous row needs a reach of at least 1")
        return self.look_back(
            lambda rows, _, window: rows.withColumns(
                {name: lag(source).over(window) for name, source in lag_columns.items()}
            )
        )

    def with_sums(
        self,
        so_far: Mapping[str, Column] | None = None,
        from_here: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-group running sums (``so_far``), reverse running sums (``from_here``) and totals (``overall``).

        All sums include the current row and treat nulls as zero.
        """
        so_far, from_here, overall = so_far or {}, from_here or {}, overall or {}
        exprs = {
            name: coalesce(expr, lit(0))
            for name, expr in {**so_far, **overall, **from_here}.items()
        }
        windows = {
            **dict.fromkeys(
                so_far, self._window().rowsBetween(Window.unboundedPreceding, 0)
            ),
            **dict.fromkeys(overall, Window.partitionBy(*self._partition)),
            **dict.fromkeys(
                from_here,
                self._window(reverse=True).rowsBetween(Window.unboundedPreceding, 0),
            ),
        }
        sums_df = self._spread(self._sliced(self.rows)).withColumns(
            {name: F.sum(expr).over(windows[name]) for name, expr in exprs.items()}
        )
        if not self.is_cut:
            return sums_df

        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following_window = group_window.orderBy(desc(_SLICE_COLUMN)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = {
            **{name: F.sum(name).over(preceding_window) for name in so_far},
            **{name: F.sum(name).over(group_window) - col(name) for name in overall},
            **{name: F.sum(name).over(following_window) for name in from_here},
        }
        offsets_df = (
            self._sliced(self.cut_rows())
            .groupBy(*self._partition)
            .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
            .select(
                *self._partition,
                struct(*[expr.alias(name) for name, expr in offsets.items()]).alias(
                    "_rest"
                ),
            )
        )
        return (
            join_summary(sums_df, materialize_lookup(offsets_df), self._partition)
            .withColumns(
                {
                    name: col(name) + coalesce(col("_rest")[name], lit(0))
                    for name in exprs
                }
            )
            .drop(_SLICE_COLUMN, "_rest")
        )

    def runs(
        self, value_col: str, measures: Mapping[str, RunMeasure], keep: Column
    ) -> DataFrame:
        """Return one row per maximal run of equal, non-null values in ``value_col``, filtered by ``keep``.

        The order must be a single timestamp column, unique within each group. Each run has ``start_ts``, ``end_ts``,
        its ``measures``, and ``next_ts``, the timestamp of the first row after the run.
        """
        (time_col,) = self.order
        single_row_runs_df = self._spread(self._sliced(self.rows)).select(
            *self._partition,
            value_col,
            col(time_col).alias("start_ts"),
            col(time_col).alias("end_ts"),
            lit(None).cast(self.rows.schema[time_col].dataType).alias("next_ts"),
            lit(True).alias("_may_continue"),
            *[expr.alias(name) for name, (_, expr) in measures.items()],
        )
        runs_df = _merge_adjacent_runs(
            single_row_runs_df, self._partition, value_col, measures, keep
        )
        if self.is_cut:
            # Only the first and last run of a slice can be incomplete. These share one window partition per group
            # so they can be merged, while each complete run gets its own.
            at_boundary = col("_may_continue") | col("next_ts").isNull()
            keyed_df = runs_df.filter(at_boundary | keep).withColumn(
                "_lane", when(~at_boundary, col("start_ts"))
            )
            runs_df = _merge_adjacent_runs(
                keyed_df, [*self.keys, "_lane"], value_col, measures, keep
            )
        return runs_df.filter(keep).select(
            *self.keys, value_col, "start_ts", "end_ts", "next_ts", *measures
        )

    @property
    def _partition(self) -> list[str]:
        return [
            *self.keys,
            *([_SLICE_COLUMN] if self.is_cut else []),
            *([TASK_COLUMN] if self._tasks else []),
        ]

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by all of the window's partition columns.

        Spark would otherwise reuse an existing partitioning on a subset of them, such as one left by a join on the
        device. That would put all groups of a hot device in a single task.
        """
        if self._tasks and self.is_cut:
            return rows.withColumn(
                TASK_COLUMN, (col(TASK_COLUMN) + col(_SLICE_COLUMN)) % self._tasks
            ).repartitionById(self._tasks, TASK_COLUMN)
        if self._tasks:
            return rows
        return rows.repartition(*self._partition) if len(self._partition) > 1 else rows

    def _window(self, reverse: bool = False) -> WindowSpec:
        direction = desc_nulls_first if reverse else asc_nulls_last
        return Window.partitionBy(*self._partition).orderBy(*map(direction, self.order))

    def _position(self) -> Column:
        """Build a struct sort key that matches the row order, with nulls last."""
        fields = [
            field for name in self.order for field in (col(name).isNull(), col(name))
        ]
        return struct(
            *[field.alias(f"part{index}") for index, field in enumerate(fields)]
        )

    def _sample(self, interval: int) -> DataFrame:
        return self._sampled.filter(_in_hash_sample(self._identity, interval))

    def _plan_cuts(self) -> None:
        spark = self.rows.sparkSession
        min_slice_rows = _get_min_slice_rows(spark)
        interval = max(1, min_slice_rows // _SAMPLES_PER_SLICE)
        group_sizes_df = (
            self._sample(interval)
            .groupBy(*self.keys)
            .agg((count("*") * interval).alias("_size"))
        )
        total_rows, max_group_rows = group_sizes_df.agg(
            F.sum("_size"), F.max("_size")
        ).first()

        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        slice_rows = max(
            min_slice_rows,
            (total_rows or 0)
            // min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES),
        )
        if (max_group_rows or 0) >= 2 * slice_rows:
            self._search_steps = math.ceil(math.log2(2 * max_group_rows / slice_rows))
            self._cuts = materialize_lookup(self._choose_cuts(slice_rows))

    def _choose_cuts(self, slice_rows: int) -> DataFrame:
        """Compute each skewed group's boundaries: where every slice after the first, and its overlap, starts.

        The sample is a subset of the input, so ``reach`` samples before a boundary span at least ``reach`` rows.
        """
        interval = _rows_per_sample(slice_rows, self._reach)
        samples_per_slice = max(slice_rows // interval, self._reach + 1)
        window = Window.partitionBy(*self.keys).orderBy("start")
        sample_df = (
            self._sample(interval)
            .select(*self.keys, self._position().alias("start"))
            .distinct()
        )
        numbered_df = sample_df.withColumns(
            {
                "lead_in": lag("start", self._reach).over(window),
                "_before": row_number().over(window) - 1,
            }
        )
        in_search_range = col("_before").between(
            1, samples_per_slice * 2**self._search_steps - 1
        )
        return (
            numbered_df.filter(
                in_search_range & (col("_before") % samples_per_slice == 0)
            )
            .groupBy(*self.keys)
            .agg(
                sort_array(collect_list(struct("start", "lead_in"))).alias(
                    _BOUNDARIES_COLUMN
                )
            )
        )

    def _sliced(self, rows: DataFrame, lead_in: bool = False) -> DataFrame:
        """Assign slice IDs by binary search over each group's boundaries, adding overlap rows if ``lead_in`` is set."""
        if not self.is_cut:
            return rows
        sort_key = self._position()
        slice_id = col(_SLICE_COLUMN)
        rows = (
            join_summary(rows, self._cuts, self.keys)
            if self.keys
            else rows.withColumn(_BOUNDARIES_COLUMN, self._cuts.scalar())
        )
        rows = rows.withColumn(_SLICE_COLUMN, lit(0))
        for step in (2**power for power in reversed(range(self._search_steps))):
            reached_boundary = (
                get(_BOUNDARIES_COLUMN, slice_id + (step - 1))["start"] <= sort_key
            )
            rows = rows.withColumn(
                _SLICE_COLUMN,
                when(reached_boundary, slice_id + step).otherwise(slice_id),
            )
        if lead_in:
            in_overlap = get(_BOUNDARIES_COLUMN, slice_id)["lead_in"] <= sort_key
            overlap_flags = when(in_overlap, lit([False, True])).otherwise(lit([False]))
            rows = rows.withColumn(_OVERLAP_COLUMN, explode(overlap_flags))
            rows = rows.withColumn(
                _SLICE_COLUMN, slice_id + col(_OVERLAP_COLUMN).cast("int")
            )
        return rows.drop(_BOUNDARIES_COLUMN)


def is_sampled(spark: SparkSession, identity: Sequence[str], reach: int) -> Column:
    """Return a predicate for the rows :class:`Sequences` may sample, so a job can extract them in an earlier pass."""
    return _in_hash_sample(identity, sampling_interval(spark, reach))


def sampling_interval(spark: SparkSession, reach: int) -> int:
    """Return the number of input rows represented by each row matching :func:`is_sampled`."""
    return _rows_per_sample(_get_min_slice_rows(spark), reach)


def _in_hash_sample(identity: Sequence[str], interval: int) -> Column:
    """Return a predicate that selects about one in ``interval`` rows by hash.

    Unlike ``DataFrame.sample``, it is deterministic, and a smaller sample is always a subset of a larger one.
    """
    return xxhash64(*identity) <= 2**64 // interval - 2**63 - 1


def _get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _rows_per_sample(slice_rows: int, reach: int) -> int:
    return max(1, slice_rows // max(_SAMPLES_PER_SLICE, 16 * reach))


def _merge_adjacent_runs(
    runs_df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, RunMeasure],
    keep: Column,
) -> DataFrame:
    """Merge each partial run flagged ``_may_continue`` into the previous run if their values are equal."""
    window = Window.partitionBy(*partition_cols).orderBy("start_ts")
    value = col(value_col)
    prev_value = lag(value_col).over(window)
    next_value = lead(value_col).over(window)
    flagged_df = runs_df.withColumns(
        {
            "_opens": (~is_true(col("_may_continue") & (prev_value == value))).cast(
                "long"
            ),
            "_stands_alone": is_true((prev_value != value) & (next_value != value)),
            "_may_continue": prev_value.isNull(),
            "next_ts": coalesce("next_ts", lead("start_ts").over(window)),
        }
    )
    # When values change frequently, most runs are already complete and can be filtered before the aggregation.
    return (
        flagged_df.filter(~col("_stands_alone") | keep)
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "_run", value_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            max_by("next_ts", "end_ts").alias("next_ts"),
            bool_or("_may_continue").alias("_may_continue"),
            *[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()],
        )
    )
