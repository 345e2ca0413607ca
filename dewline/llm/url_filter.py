"""URL filtering with a small set of host and path rules, falling back to a URL blocklist of any size.

A blocked Bloom filter built from the blocklist rules out most pages map-side. Only possible matches are shuffled into
a hash join with the blocklist, which removes the false positives.
"""

import math
import string
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from dewline.functions.columns import is_true
from dewline.llm.tables import unwrap_row, wrap_row
from dewline.scratch import materialize

BITS_PER_URL = 16
MAX_FILTER_BYTES = 64 << 20

# A block is one cache line of eight 64-bit words. A URL sets one bit in each word of a single block.
_WORDS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)

# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, applied to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` columns for each page's ``url``.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, a page is blocked
    when its canonical URL equals that of any ``url`` in ``blocklist``. The broadcast Bloom filter is capped at
    ``max_filter_bytes``: a larger blocklist sends more false positives to the join but does not affect the result.

    Each input row is returned exactly once, even with duplicate rows or URLs. A URL that is null or lacks ``://`` gets
    an empty host and path and a null canonical URL, and is allowed. Input columns with the names above are replaced.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(col("url")).alias("canonical")).distinct()
    ).dropna()
    num_blocks = max(
        1,
        min(math.ceil(blocked_urls.count() * bits_per_url / 8), max_filter_bytes)
        // _BLOCK_BYTES,
    )
    keyed_pages = pages.select(wrap_row(), canonical_url(col("url")).alias("canonical"))
    probed = probe_bloom_filter(
        keyed_pages, build_bloom_filter(blocked_urls, num_blocks), num_blocks
    )
    bloom_negatives = probed.filter(~col("possible"))
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    bloom_positives = probed.filter("possible").join(
        blocklist_lookup, "canonical", "left"
    )

    url = col("row.url")
    all_pages = bloom_positives.unionByName(bloom_negatives, allowMissingColumns=True)
    all_pages = all_pages.withColumns(
        {"host": url_host(url), "path": url_path(url), "listed": is_true(col("listed"))}
    )
    return unwrap_row(
        all_pages.withColumn(
            "rule", _match_longest_rule(col("host"), col("path"), rules)
        ),
        host=col("host"),
        path=col("path"),
        canonical_url=col("canonical"),
        rule=col("rule.name"),
        listed=col("listed"),
        verdict=coalesce(
            "rule.verdict", when(col("listed"), "block").otherwise("allow")
        ),
    )


def build_bloom_filter(urls: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter on ``canonical`` and return its non-empty blocks. Bits are combined before the shuffle."""
    words = [
        bit_or(mask).alias(word) for word, mask in zip(_WORDS, _bits(), strict=True)
    ]
    return _with_bloom_hashes(urls, num_blocks).groupBy("block").agg(*words)


def probe_bloom_filter(
    urls: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a ``possible`` column that is true if the filter may contain ``canonical``. Each lookup reads one block."""
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORDS, _bits(), strict=True)
        ),
    )
    probed = _with_bloom_hashes(urls, num_blocks).join(
        broadcast(bloom_filter), "block", "left"
    )
    return probed.select(
        *urls.columns,
        (col("canonical").isNotNull() & is_true(all_bits_set)).alias("possible"),
    )


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    host = translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return coalesce(host, lit(""))


def url_path(url: Column) -> Column:
    """Extract the text between the host and the query or fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, fragment, tracking parameters, ``/./`` and repeated or
    trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    parameters = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    query = array_join(
        sort_array(
            F.filter(
                parameters,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return concat(nullif(host, lit("")), concat_ws("?", path, nullif(query, lit(""))))


def _with_bloom_hashes(urls: DataFrame, num_blocks: int) -> DataFrame:
    block_index = pmod(xxhash64("canonical"), lit(num_blocks))
    return urls.withColumns(
        {"block": block_index, "pattern": xxhash64(lit("bits"), "canonical")}
    )


def _bits() -> list[Column]:
    """Return a single-bit mask for each word of a block, derived from the ``pattern`` hash."""
    bit_positions = (
        shiftright("pattern", 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]


def _match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )
