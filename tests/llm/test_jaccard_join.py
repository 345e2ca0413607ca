import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from dewline.llm import token_groups
from dewline.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from tests.helpers import row_multiset, stages_run
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def brute_force(rows: list[tuple], percent: int = 80, width: int = 5) -> list[tuple]:
    shingles = [
        (
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
        for tokens in (words(row[1]) for row in rows)
    ]
    components = [{node} for node in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    member_ids = [
        {rows[node][0] for node in component} - {None} for component in components
    ]
    return [
        (row[0], len(shingles[n]), min(member_ids[n], default=None), link_counts[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [["the"], [tokens[position], "and"], [f"new{rng.random()}"]]
        )
    return " ".join(tokens)


def generate_near_duplicates() -> list[tuple]:
    """Generate chains and clusters of near-duplicates above and below the threshold, with a few shared headers."""
    rng = random.Random(3)
    headers = [generate_text(rng, 30) for _ in range(3)]
    texts = []
    for _ in range(25):
        cluster = [
            f"{rng.choice(['', *headers])} {generate_text(rng, rng.choice([2, 6, 60, 150]))}"
        ]
        for _ in range(rng.choice([0, 1, 4, 40])):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.choice([0, 1, 1, 2, 3])
                )
            )
        texts += cluster
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("percent", "width", "group_size"),
    [(80, 5, 512), (80, 5, 3), (50, 2, 8), (100, 1, 2)],
)
def test_links_and_components_match_brute_force_for_any_group_size(
    spark, percent, width, group_size
):
    rows = generate_near_duplicates()
    docs_df = documents(spark, rows)
    expected = brute_force(rows, percent, width)
    assert row_multiset(
        find_similar_documents(
            docs_df, percent, width, True, group_size, block_words=1000
        )
    ) == row_multiset(expected)
    assert row_multiset(
        find_similar_documents(docs_df, percent, width, False, group_size)
    ) == row_multiset([row[:3] for row in expected])


def test_handles_edge_cases_and_threshold_boundary(spark):
    rows = [
        *edge_case_rows(),
        *[
            (1, "a b c d e f g h"),
            (2, "A b c d e f g h i"),
            (3, "a b c d e f g"),
            (None, "a  b c\td e f g h\n"),
        ],
        *[
            (4, "x y"),
            (5, "X Y"),
            (6, "x y z"),
            (7, "É"),
            (8, "é"),
            (9, "la " * 5),
            (10, "la " * 50),
        ],
        *[
            (20 + n, f"p q r s t u v w {suffix}")
            for n, suffix in enumerate(["one", "two", "three", ""])
        ],
        *[
            (30 + n, f"k l m n o p q r {suffix}")
            for n, suffix in enumerate(["one", "two", "three"])
        ],
    ]
    expected = brute_force(rows)
    assert {
        (2, 5, 1, 2),
        (3, 3, 3, 0),
        (5, 1, 4, 1),
        (8, 1, 8, 0),
        (10, 1, 9, 1),
        (-1, 0, -1, 0),
    } < set(expected)
    assert {(21, 5, 20, 1), (23, 4, 20, 3), (31, 5, 31, 0)} < set(expected)
    assert row_multiset(
        find_similar_documents(
            with_clashing_columns(documents(spark, rows)), count_links=True
        )
    ) == row_multiset(expected)


def test_overlap_filter_prunes_queries_with_upper_bound_below_threshold():
    def get_candidate_nodes(min_size: int) -> list[int]:
        return (
            token_groups._filter_by_overlap(queries, np.arange(20), min_size, 80)[0]
            .field("node")
            .to_pylist()
        )

    # Query n has ten tokens, n of which are in the union of the group's token sets.
    queries = pa.array(
        [
            {"node": n, "size": 10, "copies": 1, "shared": list(range(n - 10, n))}
            for n in range(11)
        ]
    )
    assert [get_candidate_nodes(min_size) for min_size in (5, 10, 12, 13)] == [
        [8, 9, 10],
        [9, 10],
        [10],
        [],
    ]


def test_large_cluster_of_exact_and_numbered_duplicates_avoids_pairwise_comparison(
    spark,
):
    text = generate_text(random.Random(5), 60, 10**9)
    suffix = when(col("id") < 30_000, col("id").cast("string"))
    docs_df = spark.range(60_000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(text), suffix).alias("text")
    )
    result_df = find_similar_documents(docs_df, count_links=True)
    assert row_multiset(
        result_df.groupBy("component_id", "n_links").count()
    ) == row_multiset([(0, 59_999, 60_000)])


def test_rows_written_scale_linearly_with_near_duplicate_cluster_size(spark):
    rng, rows_written = random.Random(7), []
    tokens = generate_text(rng, 300, 10**9).split()
    for size in (1000, 4000):
        edit_positions = [set(rng.sample(range(300), 2)) for _ in range(size)]
        texts = [
            " ".join(
                "the" if n in positions else token for n, token in enumerate(tokens)
            )
            for positions in edit_positions
        ]
        with stages_run(spark) as stages:
            result_df = find_similar_documents(
                documents(spark, list(enumerate(texts))), group_size=32
            )
            assert row_multiset(result_df, "component_id") == {(0,): size}
        rows_written.append(sum(stage.written for stage in stages))
    assert rows_written[1] < 6 * rows_written[0]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(6), 100)
    rows = [
        *edge_case_rows(),
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (2, f"{text} other"),
        (9, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert row_multiset(deduplicated_df, "doc_id") == row_multiset(
        [row[:1] for row in {*edge_case_rows(), (2,), (9,)}]
    )
    assert keeps_clashing_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []
