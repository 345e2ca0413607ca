import math
import random
from collections import Counter

import numpy as np
import pytest

from dewline.llm.bm25 import K1, B, BlockMaxIndex
from dewline.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from dewline.llm.words import HashedTokens
from tests.helpers import row_multiset, create_df, explain_plan
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def leaked_items(leaks_df) -> dict[int, list]:
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in leaks_df.collect()
        if row.leaks
    }


def reference_scores(
    entries: list[list[int]], queries: list[set[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([len(e) for e in entries])
    scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights.get(term, 0) for term in query
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize(
    ("block_entries", "threshold"),
    [(1, 0.3001), (4, 0.1001), (4, 0.6001), (64, 0.3001)],
)
def test_block_max_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = random.Random(17)
    entries = [
        [int(300 ** rng.random()) for _ in range(rng.randrange(1, 30))]
        for _ in range(150)
    ]
    index = BlockMaxIndex(
        HashedTokens(
            np.concatenate(entries), np.array([len(entry) for entry in entries])
        ),
        block_entries,
    )
    vocabulary = set(index.terms.tolist())
    queries = [
        {int(300 ** rng.random()) for _ in range(rng.randrange(80))} & vocabulary
        for _ in range(120)
    ] + [set()]
    term_ids = np.searchsorted(
        index.terms, [term for query in queries for term in query]
    )
    hits = index.search(
        term_ids, np.array([len(query) for query in queries]), threshold
    )
    expected = {
        pair: score
        for pair, score in reference_scores(entries, queries).items()
        if score >= threshold
    }
    assert len(expected) > 100 and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "index_bytes", [3000, 1 << 24], ids=["several indexes", "one index"]
)
def test_detects_leaks_at_every_offset_without_false_positives(spark, index_bytes):
    rng = random.Random(18)
    items = [
        (item_id, generate_text(rng, rng.choice([12, 30, 48, 49, 200])))
        for item_id in range(30)
    ]
    quotes = [text.upper().replace(" ", ", ") for _, text in items]
    rows = [
        (n, f"{generate_text(rng, n)}\n{quotes[n % 30]}. {generate_text(rng, n % 7)}")
        for n in range(150)
    ]
    rows += [(n, generate_text(rng, 400)) for n in range(200, 300)]
    rows += [(300 + n, " ".join(sorted(text.split()))) for n, text in items]
    rows += [
        (
            400,
            f"{items[3][1]} {generate_text(rng, 100_000)} {items[1][1]} {items[3][1]}",
        )
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        create_df(spark, ITEM_SCHEMA, items),
        rules=LeakRules(index_bytes=index_bytes),
    )
    assert leaked_items(leaks_df) == {n: [n % 30] for n in range(150)} | {400: [1, 3]}


def test_scores_edited_and_partial_quotes_by_overlap(spark):
    tokens = generate_text(random.Random(19), 40, 10**9).split()
    quotes = [
        tokens,
        [*tokens[:15], "changed", *tokens[16:28], "added", *tokens[28:]],
        tokens[:28],
        tokens[:22],
        tokens[:8],
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(quote)) for doc_id, quote in enumerate(quotes)]
    )
    results = (
        find_leaks(docs_df, create_df(spark, ITEM_SCHEMA, [(1, " ".join(tokens))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.question_overlap for leak in row.leaks] for row in results] == [
        [1],
        [39 / 40],
        [0.7],
        [],
        [],
    ]


def test_both_question_and_answer_are_verified(spark):
    question = "Which river runs through the made-up town of Quillmere in spring?"
    answer = "The Varn"
    items_df = create_df(
        spark, "item_id string, q string, a string", [("geo-1", question, answer)]
    )
    docs_df = documents(
        spark,
        [
            (1, f"{question} Answer: the Varn."),
            (2, f"{question} Nobody knows."),
            (3, answer),
        ],
    )
    assert leaked_items(find_leaks(docs_df, items_df, "q", "a")) == {1: ["geo-1"]}
    lenient_results = (
        find_leaks(docs_df, items_df, "q", "a", LeakRules(min_answer_overlap=0))
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.answer_overlap for leak in row.leaks] for row in lenient_results] == [
        [1],
        [0],
        [],
    ]


def test_handles_edge_case_documents_and_items(spark):
    duplicate_text = "this very row comes twice in the table"
    null_id_text = "a row without any id at all"
    unmatchable_items = [(3, None), (4, "?"), (5, "short")]
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (2, duplicate_text),
            (None, null_id_text),
            *unmatchable_items,
        ],
    )
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    leaks_df = find_leaks(docs_df, with_clashing_columns(items_df))
    assert leaks_df.count() == len(edge_case_rows()) and leaked_items(leaks_df) == {
        -4: [1, 2],
        None: [None],
    }
    cleaned_df = drop_contaminated(docs_df, items_df)
    assert row_multiset(cleaned_df, "text") == row_multiset(
        [
            row[1:2]
            for row in edge_case_rows()
            if row[1] not in (duplicate_text, null_id_text)
        ]
    )
    assert keeps_clashing_columns(leaks_df) and keeps_clashing_columns(cleaned_df)


def test_handles_empty_inputs(spark):
    text = "one two three four five six"
    assert (
        find_leaks(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, text)]), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_plan_uses_single_arrow_udf_without_shuffle_or_join(spark):
    text = "one two three four five six"
    plan = explain_plan(
        drop_contaminated(
            documents(spark, [(1, text)]), create_df(spark, ITEM_SCHEMA, [(1, text)])
        )
    )
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count(") ArrowEvalPython") == 1
    )
