import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dewline.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    measure,
    plan_mix,
    sample_mix,
)
from tests.helpers import row_multiset, create_df, explain_plan
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    with_clashing_columns,
    words,
)


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    caps, capped = {source: max_epochs * size for source, size in sizes.items()}, {}
    while uncapped_weight := sum(
        weights[source] for source in sizes if source not in capped
    ):
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return dict.fromkeys(sizes, 0) | capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(16)
    sources = rng.choices(
        ["big", "B", "b", "ü", "\uff5e", "😀", None, "tiny"],
        [40, 9, 9, 9, 9, 9, 9, 1],
        k=3000,
    )
    generated_rows = [
        (doc_id, "w " * rng.randrange(200), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*generated_rows, *edge_case_rows(), (5000, "", "en", "wordless")]


@pytest.fixture(scope="module")
def sizes(spark, rows):
    return measure(with_clashing_columns(documents(spark, rows)))


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(1.5, 2), (0.2, 1), (3.3, 4), (9, 2), (0, 2)]
)
def test_targets_match_reference_and_thresholds_match_sorted_selection(
    rows, sizes, budget, max_epochs
):
    words_by_source = Counter()
    for _, text, _, source in rows:
        words_by_source[source] += len(words(text))
    sorted_sources = sorted(
        words_by_source, key=lambda source: (source is None, source)
    )
    targets = reference_targets(
        words_by_source,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        budget,
        max_epochs,
    )

    plan = plan_mix(sizes, assign_cyclic_weights(sizes), budget, max_epochs)
    copy_counts = count_copies(sizes, plan).orderBy("position").collect()
    assert row_multiset(
        [(row.doc_id, row.size) for row in copy_counts]
    ) == row_multiset([(row[0], len(words(row[1]))) for row in rows])
    for source, target in targets.items():
        source_rows = [row for row in copy_counts if row.source == source]
        copies = [row.copies for row in source_rows]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            words_by_source[source],
            pytest.approx(target),
        )
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, max_epochs
        )
        words_by_position = Counter()
        for row in source_rows:
            words_by_position[row.position] += row.size
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) <= max(words_by_position.values()) / 2 + 0.5


def test_smaller_budget_mix_is_subset_of_larger_budget_mix(spark, rows, sizes):
    docs = with_clashing_columns(documents(spark, rows))
    mixes = [
        sample_mix(docs, plan_mix(sizes, assign_cyclic_weights(sizes), budget))
        for budget in (0.3, 0.31, 1.5)
    ]
    small, medium, large = (row_multiset(mix_df, "doc_id", "epoch") for mix_df in mixes)
    assert small < medium < large and {epoch for _, epoch in large} == {1, 2}
    assert keeps_clashing_columns(mixes[0]) and "Sort" not in explain_plan(mixes[0])


def test_mix_matches_copy_counts_regardless_of_partitioning(spark, rows, sizes):
    docs = documents(spark, rows).repartition(5)
    weights = create_df(
        spark,
        "source string, weight int",
        [("big", 1), ("big", 2), (None, 1), ("b", -1), ("gone", 9)],
    )
    mix_df = sample_mix(docs, plan_mix(measure(docs), weights, budget=0.5))
    copy_counts = count_copies(sizes, plan_mix(sizes, weights, budget=0.5)).collect()
    assert row_multiset(mix_df, "doc_id") == row_multiset(
        [(row.doc_id,) for row in copy_counts for _ in range(row.copies)]
    )
    targets = {row.source: row.target for row in copy_counts if row.target}
    assert set(targets) == {"big", None} and targets["big"] == pytest.approx(
        3 * targets[None]
    )


def test_large_boundary_bucket_is_refined_to_exact_word_count(spark):
    docs = (
        spark.range(300_000)
        .select("id", lit("w"), lit("s"))
        .toDF("doc_id", "text", "source")
    )
    sizes = measure(docs)
    assert (
        sample_mix(
            docs, plan_mix(sizes, assign_cyclic_weights(sizes), budget=0.41234)
        ).count()
        == 123_702
    )


def test_empty_input(spark):
    sizes = measure(documents(spark, []))
    assert (
        count_copies(sizes, plan_mix(sizes, assign_cyclic_weights(sizes))).collect()
        == []
    )
