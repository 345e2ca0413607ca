import random
from collections import defaultdict

from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from dewline.llm.boilerplate import (
    drop_boilerplate,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.helpers import row_multiset
from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    edge_case_rows,
    with_clashing_columns,
)

WHITESPACE = " \t\x0b\x0c\r"


def brute_force(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)].add(source)
    sites_by_line[""].clear()
    cleaned_rows = []
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        removed_indices = {
            i
            for i, line in enumerate(lines)
            if len(sites_by_line[line.strip(WHITESPACE)]) >= min_sites
        }
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned_rows.append(
            (doc_id, text and cleaned_text, tuple(sorted(removed_indices)))
        )
    return cleaned_rows


def test_removal_matches_brute_force_with_edge_cases(spark):
    rng = random.Random(14)

    def generate_line() -> str:
        content = rng.choice(["", f"line {int(300 ** rng.random())}"])
        return rng.choice(["", " ", "\t"]) + content + rng.choice(["", "\r"])

    sources = [None, "", *map(str, range(12))]
    rows = [
        (
            n,
            "\n".join(generate_line() for _ in range(rng.randrange(12))),
            "en",
            rng.choice(sources),
        )
        for n in range(300)
    ]
    rows += [*edge_case_rows(), *rows[:5], (7, "line 1\nmine\n" * 40_000, "en", "web")]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(documents(spark, rows)), min_sites=6
    )
    actual = [
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in cleaned_df.collect()
    ]
    assert row_multiset(actual) == row_multiset(
        brute_force(rows, 6)
    ) and keeps_clashing_columns(cleaned_df)


def test_uses_exact_counts_near_threshold_and_sketch_estimates_elsewhere(spark):
    lines_df = spark.range(1, 900).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("number")
    )
    lines_df = lines_df.select("line", xxhash64("line", "number").alias("site"))
    boilerplate = {
        row.line: row
        for row in find_boilerplate_lines(
            lines_df.union(lines_df), min_sites=300, sketch_bits=8
        ).collect()
    }
    assert set(boilerplate) == set(range(300, 900))
    assert all(
        boilerplate[line].exact and boilerplate[line].sites == line
        for line in range(300, 320)
    )
    assert not any(boilerplate[line].exact for line in range(600, 900))


def test_keeps_lines_repeated_within_one_site_and_drops_boilerplate_only_documents(
    spark,
):
    rows = [(n, "own footer\nshared", "en", "big") for n in range(500)]
    rows += [(500, " \nshared", "en", "b"), (501, "shared\nnews", "en", None)]
    rows += [(502, "", "en", "b"), (503, None, "en", "b")]
    cleaned_df = drop_boilerplate(documents(spark, rows), min_sites=3)
    assert cleaned_df.columns == ["doc_id", "text", "lang", "source"]
    assert row_multiset(cleaned_df, "text") == {
        ("own footer",): 500,
        ("news",): 1,
        ("",): 1,
        (None,): 1,
    }


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
