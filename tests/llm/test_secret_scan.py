"""Test secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import inline

from dewline.llm.queries import document_secrets
from dewline.llm.secret_scan import scan_secrets
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns

FILES_SCHEMA = "doc_id long, text string, project string, account string"
BASE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def made_up(seed: object, length: int = 24) -> str:
    return "".join(
        random.Random(str(seed)).choices(
            "ghijkmnpqrstuvwGHJKLMNPQRSTUVW23456789", k=length
        )
    )


def base_digest(text: str | None) -> tuple:
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    joined = ",".join(span for _, _, span in sorted(spans))
    return (
        *(sum(pattern_index == n for _, pattern_index, _ in spans) for n in range(3)),
        hashlib.sha256(joined.encode()).hexdigest(),
    )


def extract_secrets(spark, rows: list[tuple], **options):
    scanned_df = scan_secrets(
        with_clashing_columns(create_df(spark, FILES_SCHEMA, rows)),
        "project",
        "account",
        **options,
    )
    return scanned_df.select("doc_id", inline("secrets"))


def test_base_spans_match_reference_regex_code_point_offsets(spark, tmp_path):
    rng = random.Random(15)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "to\u212aen",
        "secret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "Z9" * 4,
        "Z9" * 8,
        "0af" * 4,
        "123" * 8,
        "abcde",
        "x.y-z/1",
        "token=token = ",
        "=",
        "=",
    ]
    fragments += ["😀", "é"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(600)
    ] + edge_case_rows()
    rows += [(600, "x " * 200_000 + "passwd=" + "a" * 100_000)] * 2
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_secrets(spark, str(tmp_path)).collect()
    assert row_multiset([row[:5] for row in actual]) == row_multiset(
        [(row[0], *base_digest(row[1])) for row in rows]
    )
    assert min(sum(row[f"n_{kind}"] for row in actual) for kind in BASE_PATTERNS) > 20
    for row in actual:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in BASE_PATTERNS
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_ownership_separates_examples_from_live_credentials(spark):
    def create_file_rows(
        doc_id: int, secret: str, repositories: list[tuple]
    ) -> list[tuple]:
        return [
            (doc_id, f'api_key = "{secret}"', project, account)
            for account, project in repositories
        ]

    rows = [
        *create_file_rows(
            1, made_up("tutorial"), [(f"user{n}", "demo") for n in range(5)]
        ),
        *create_file_rows(
            2, made_up("leak"), [("acme", f"service{n}") for n in range(60)] * 2
        ),
        *create_file_rows(3, made_up("forked"), [("acme", "app"), ("fan", "app")]),
        *create_file_rows(
            4, made_up("vendored"), [(f"user{n % 2}", f"project{n}") for n in range(50)]
        ),
        *create_file_rows(5, "your_key_goes_here", [("acme", "app")]),
        *create_file_rows(6, "aaaabbbb", [("acme", "app")]),
        *create_file_rows(7, made_up("orphan"), [(None, None), (None, "app")]),
    ]
    actual = set(
        row_multiset(
            extract_secrets(spark, rows), "doc_id", "owners", "repositories", "verdict"
        )
    )
    assert actual == {
        *[
            (1, 5, 5, "example"),
            (2, 1, 60, "live"),
            (3, 2, 2, "shared"),
            (4, 2, 50, "example"),
        ],
        *[(5, 1, 1, "weak"), (6, 1, 1, "weak"), (7, 1, 2, "live")],
    }


def test_detects_known_formats_and_hashes_values_consistently_across_formats(spark):
    key = made_up("key", 36)
    pem_lines = [made_up(line, 64) for line in range(3)]
    pem_boundary = "-----{} PRIVATE KEY-----"
    texts = {
        "github": f"ghp_{key}",
        "slack": f"xoxb-{key}",
        "stripe": f"sk_live_{key}",
        "google": f"AIza{key[:35]}",
        "bearer": f"Authorization: Bearer {key}",
        "url": f"db://admin:{key}@db.example/x",
        "pem": "\n".join(
            [pem_boundary.format("BEGIN"), *pem_lines, pem_boundary.format("END")]
        ),
    }
    rows = [
        (doc_id, f"é {text} z", "app", kind)
        for doc_id, (kind, text) in enumerate(texts.items())
    ]
    findings = extract_secrets(spark, rows).orderBy("doc_id").collect()
    assert [(row.kind, row.owners) for row in findings] == [
        (kind, 1 + (kind in ("bearer", "url"))) for kind in texts
    ]
    assert rows[5][1][findings[5].value_start : findings[5].value_end] == key
    assert key not in str(findings)


def test_empty_input(spark):
    assert extract_secrets(spark, []).collect() == []
