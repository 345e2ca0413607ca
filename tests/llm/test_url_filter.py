"""Test URL filtering. All hosts and credentials in this file are fake."""

import pytest
from pyspark.sql.functions import col, count_if, format_string, lit

from dewline.llm.url_filter import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.helpers import row_multiset, create_df, explain_plan, values
from tests.llm.corpora import keeps_clashing_columns, with_clashing_columns

RULES = [
    UrlRule("allow", "test", "/"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
]


def create_pages_df(spark, *urls: str | None):
    return create_df(spark, "page_id long, url string", list(enumerate(urls)))


def create_numbered_urls_df(spark, start: int, stop: int, step: int = 1):
    return spark.range(start, stop, step).select(
        "id", format_string("http://a.example/%d", "id").alias("url")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Shop.TEST/en/a?b#c",
            "www.shop.test",
            "/en/a",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://m.shop.test/en/", "m.shop.test", "/en/", "shop.test/en/", "block"),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("http://shop.test?next=/en/", "shop.test", "", None, "allow"),
        ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
        ("x?y://É.example/a\nb://c#/d", "É.example", "/a\nb://c", None, "allow"),
        ("http://listed.test/page", "listed.test", "/page", "test/", "allow"),
        ("http://listed.example/page", "listed.example", "/page", None, "block"),
        (
            "http://long.example/" + "a/" * 200_000,
            "long.example",
            "/" + "a/" * 200_000,
            None,
            "allow",
        ),
        ("file:///etc", "", "/etc", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("shop.test/en/", "", None, None)],
    ]
    blocklist_urls = [
        "https://listed.test/page",
        *["https://www.listed.example/page/"] * 2,
    ]
    blocklist = create_pages_df(spark, *blocklist_urls, None, "", "file:///etc")
    docs = with_clashing_columns(
        create_pages_df(spark, *(case[0] for case in cases))
    ).withColumn("host", lit(1))
    classified_df = classify_urls(docs.union(docs), blocklist, RULES)
    assert row_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == row_multiset(cases * 2) and keeps_clashing_columns(classified_df)


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/en")]
    assert row_multiset(
        classify_urls(
            create_pages_df(spark, "http://a.test/en"), create_pages_df(spark), rules
        ),
        "verdict",
    ) == row_multiset([("block",)])


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "https://u:p@WWW.A.example.:443//x/./y/?utm_source=z&b=2&a=1#top",
        "http://a.example/x/y?a=1&&b=2",
    ]
    distinct_urls = [
        "http://a.example/X/y",
        "http://a.example:8080/",
        "http://a.example/x/.y?refs=1",
        "nothing",
    ]
    canonical_df = create_pages_df(spark, *equivalent_urls, *distinct_urls).withColumn(
        "canonical", canonical_url(col("url"))
    )
    assert values(canonical_df, "canonical", "page_id") == [
        *["a.example/x/y?a=1&b=2"] * 2,
        *("a.example/X/y", "a.example:8080", "a.example/x/.y?refs=1", None),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = create_numbered_urls_df(spark, 0, 120_000).withColumnRenamed(
        "url", "canonical"
    )
    num_blocks = 20_000 * 16 // 512
    candidates_df = probe_bloom_filter(
        urls, build_bloom_filter(urls.filter("id < 20000"), num_blocks), num_blocks
    ).filter("possible")
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 300


@pytest.mark.parametrize(
    "max_filter_bytes", [64, 1 << 20], ids=["saturated filter", "roomy filter"]
)
def test_join_removes_all_false_positives(spark, max_filter_bytes):
    classified_df = classify_urls(
        create_numbered_urls_df(spark, 0, 30_000),
        create_numbered_urls_df(spark, 0, 90_000, 7),
        max_filter_bytes=max_filter_bytes,
    )
    assert row_multiset(
        classified_df.filter("verdict = 'block'"), "id"
    ) == row_multiset([(n,) for n in range(0, 30_000, 7)])
    assert classified_df.count() == 30_000 and "ShuffledHashJoin" in explain_plan(
        classified_df
    )


def test_empty_input(spark):
    assert (
        classify_urls(create_pages_df(spark), create_pages_df(spark), RULES).collect()
        == []
    )
