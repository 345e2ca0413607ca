"""Compare window operations on groups split into slices with brute-force results."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, lag, lit, when

from dewline.operators.order_statistics import discrete_percentile, median, with_ranks
from dewline.operators.sequences import MIN_SLICE_ROWS_SETTING, Sequences
from tests.helpers import row_multiset, create_df


@pytest.fixture(params=["whole", "cut"])
def is_cut(request) -> bool:
    if request.param == "cut":
        request.getfixturevalue("tiny_slices")
    return request.param == "cut"


def skewed_rows() -> list[tuple]:
    """Return ``(key, time, id, value)`` rows skewed to one hot key and the null key, with many tied or null times."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 4 + [f"k{i}" for i in range(8)]
    return [
        (
            rng.choice(keys),
            rng.choice([None, 7, rng.randrange(100)]),
            row_id,
            rng.choice([None, 1, 2, 3, 50]),
        )
        for row_id in range(600)
    ]


def group_sorted_rows(rows: list[tuple], keyed: bool = True) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2]))
    return (
        [
            [row for row in sorted_rows if row[0] == key]
            for key in {row[0] for row in rows}
        ]
        if keyed
        else [sorted_rows]
    )


def create_sequences(spark, rows, keyed=True, **options) -> Sequences:
    df = create_df(spark, "key string, time int, id int, value long", rows)
    return Sequences(df, ["key"] if keyed else [], ["time", "id"], **options)


@pytest.mark.parametrize("reach", [1, 6, 20])
def test_look_back_spans_slice_boundaries(spark, is_cut, reach):
    rows = skewed_rows()
    sequences = create_sequences(spark, rows, reach=reach)
    assert sequences.is_cut == is_cut
    result_df = sequences.look_back(
        lambda df, _, window: df.withColumn(
            "seen", collect_list("id").over(window.rowsBetween(-reach, 0))
        )
    )
    assert result_df.columns == ["key", "time", "id", "value", "seen"]
    expected = [
        [row[2] for row in group[max(0, i - reach) : i + 1]]
        for group in group_sorted_rows(rows)
        for i in range(len(group))
    ]
    assert row_multiset([row.seen for row in result_df.collect()]) == row_multiset(
        expected
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_running_sums_span_slice_boundaries(spark, is_cut, keyed):
    rows, value_col = skewed_rows(), col("value")
    result_df = create_sequences(spark, rows, keyed).with_sums(
        {"up": value_col}, {"down": value_col}, {"all": value_col}
    )
    expected = []
    for group in group_sorted_rows(rows, keyed):
        terms = [row[3] or 0 for row in group]
        total = sum(terms)
        expected += [
            (row[2], cumsum, total - cumsum + term, total)
            for row, term, cumsum in zip(group, terms, accumulate(terms))
        ]
    assert row_multiset(result_df, "id", "up", "down", "all") == row_multiset(expected)


def test_consecutive_runs_merge_across_multiple_slices(spark, is_cut):
    rng = random.Random(2)
    rows, expected = [], []
    for key, num_segments in (("hot", 60), (None, 20), ("small", 1)):
        series = [
            value
            for _ in range(num_segments)
            for value in [rng.randrange(2)] * rng.choice([1, 1, 2, 3, 9, 40])
        ]
        rows += [(key, time, value) for time, value in enumerate(series)]
        start = 0
        for value, run in groupby(series):
            end = start + len(list(run))
            if end - start >= 3:
                expected.append(
                    (
                        key,
                        value,
                        start,
                        end - 1,
                        end if end < len(series) else None,
                        end - start,
                    )
                )
            start = end
    sequences = Sequences(
        create_df(spark, "key string, time int, value int", rows), ["key"], ["time"]
    )
    assert sequences.is_cut == is_cut
    assert row_multiset(
        sequences.runs("value", {"length": (F.sum, lit(1))}, keep=col("length") >= 3)
    ) == row_multiset(expected)


def test_medians_and_percentiles_are_exact(spark, is_cut):
    rng = random.Random(3)
    groups = {
        f"of {size}": [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 20, 60, 301, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked_df = with_ranks(
        create_df(spark, "key string, value double", rows), ["key"], "value"
    )
    expected = [
        (
            key,
            statistics.median(values),
            sorted(values)[-(-95 * len(values) // 100) - 1],
        )
        for key, values in groups.items()
    ]
    assert row_multiset(
        ranked_df.groupBy("key").agg(median("value"), discrete_percentile("value", 95))
    ) == row_multiset(expected)


def test_sampled_boundaries_split_hot_key_with_tied_times_and_preserve_results(
    spark, configure
):
    configure({MIN_SLICE_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": "32"})
    total_rows, hot_key_rows = 300_000, 100_000
    key = when(col("id") < hot_key_rows, -1).otherwise(floor(col("id") / 100))
    skewed_df = spark.range(total_rows).select(
        "id", key.alias("key"), lit(0).alias("time")
    )

    def add_window_columns(df, partition_cols, window):
        partition_size = count("*").over(Window.partitionBy(*partition_cols))
        return df.withColumns(
            {"peers": partition_size, "back": col("id") - lag("id", 6).over(window)}
        )

    result_df = Sequences(
        skewed_df, ["key"], ["time", "id"], ["id"], reach=6
    ).look_back(add_window_columns)
    assert result_df.agg(F.max("peers")).first()[0] < total_rows / 30
    num_groups = 1 + (total_rows - hot_key_rows) // 100
    assert Counter(dict(result_df.groupBy("back").count().collect())) == {
        6: total_rows - 6 * num_groups,
        None: 6 * num_groups,
    }
