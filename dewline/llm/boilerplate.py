"""Line deduplication by spread: a line that many different sites print is boilerplate.

Spread, not frequency, decides, so that one large site which repeats itself condemns nothing. Everything here is a
built-in function, and the shuffles that find the lines carry hashes only.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from dewline.functions.columns import ColumnOrName, column
from dewline.llm.tables import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    unwrap_row,
    join_findings,
)
from dewline.scratch import materialize_lookup, materialize

MIN_SITES = 10
SKETCH_BITS = 10

# An estimate decides alone only if it is so many standard errors away from the threshold.
_STANDARD_ERRORS = 6
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites print, and with their ``removed_lines``.

    Lines end at line feeds, count from 0, and compare by a 64-bit hash of what they hold between outer white space.
    Blank lines always stay. Every row comes back, repeated ones too: a null text stays null, and one that loses all
    its lines is empty. All null sites are one site. An input column ``removed_lines`` is replaced.
    """
    cleaned = _clean_documents(docs, site, min_sites, sketch_bits)
    return unwrap_row(
        cleaned,
        text=col("text"),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def drop_boilerplate(
    docs: DataFrame, site: ColumnOrName = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but with the columns of ``docs``. Documents that held nothing else go."""
    cleaned = _clean_documents(docs, site, min_sites, SKETCH_BITS)
    return unwrap_row(
        cleaned.filter(col("removed").isNull() | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """The values of ``line`` that come with ``min_sites`` or more values of ``site``, and their number of ``sites``.

    Each task sends one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, however hot the line is. Only
    lines whose estimate is too close to call are counted ``exact``, and those have few sites by that very fact.
    """
    margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    possible = materialize(estimates.filter(col("sites") >= min_sites * (1 - margin)))
    certain = col("sites") > min_sites * (1 + margin)
    close = lines.join(
        materialize_lookup(possible.filter(~certain).select("line")),
        "line",
        "left_semi",
    )
    counted = (
        close.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        possible.filter(certain)
        .withColumn("exact", lit(False))
        .union(counted.withColumn("exact", lit(True)))
    )


def _clean_documents(
    docs: DataFrame, site: ColumnOrName, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Each document as ``row``, its new ``text``, and the numbers of its ``removed`` lines or null."""
    lines = materialize(_hash_lines(docs, column(site)))
    boilerplate = materialize_lookup(
        find_boilerplate_lines(lines, min_sites, sketch_bits).select("line")
    )
    condemned = lines.join(boilerplate, "line", "left_semi")
    removals = condemned.groupBy("key").agg(
        sort_array(collect_set("number")).alias("removed")
    )
    text = col("row.text")
    removed = col("removed")
    shortened = when(removed.isNull(), text).otherwise(_remove_lines(text, removed))
    return join_findings(docs, removals).withColumn("text", shortened)


def _hash_lines(docs: DataFrame, site: Column) -> DataFrame:
    keyed = docs.select(document_key(), xxhash64(site).alias("site"), "text")
    lines = keyed.select(
        "key", "site", posexplode(split("text", "\n")).alias("number", "line")
    )
    content = btrim("line", lit(_WHITESPACE_CHARS))
    return lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "line", xxhash64(content)
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def others(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: get(lines, number)), "\n")

    return evaluate_once(split(text, "\n"), others)
