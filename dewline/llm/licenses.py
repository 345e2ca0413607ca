"""Rule-based licence detection using sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of the patterns they match. Rules
then match identifier sequences, so adding, removing or reordering a clause gives a different licence or no match. This
runs as a single projection of built-in functions, without a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from dewline.llm.license_rules import (
    LICENSE_KEYWORDS,
    LEGAL_WORDS_PATTERN,
    RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    CATEGORY_PATTERNS,
)
from dewline.llm.tables import evaluate_once, unwrap_row, wrap_row

UNKNOWN = "unknown"

# Sentences end at punctuation followed by whitespace, except in "v. 2.0", and at lines without a letter or digit.
_SENTENCE_END = r"(?<!\bv)[.!?]\s|\n[^\p{L}\p{N}\n]*\n"
_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]+)"
_SPDX_NAME = r"(?<![\w.+-])(?<!WITH )(?!(?:AND|OR|WITH)\b)\w[\w.-]*[\w+]"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in the full ``text`` of each document and add these columns:

    - ``license_sentences``: the licence sentence identifiers in order, with ``unknown`` for unrecognised legal text;
    - ``licenses``: the sorted licence identifiers from matching rules and SPDX tags;
    - ``license_terms``: their most restrictive category, ``unknown`` for uncategorised legal text, or null.

    All rows are preserved. Null or empty texts get two empty arrays. Existing columns with these names are overwritten.
    """
    text = coalesce("text", lit(""))
    scanned_df = docs.select(
        wrap_row(),
        extract_sentence_ids(text).alias("sentences"),
        _extract_spdx_ids(text).alias("tagged"),
    )
    scanned_df = scanned_df.withColumn(
        "licenses", _resolve_licenses(col("sentences"), col("tagged"))
    )
    sentence_ids = col("sentences")
    licenses = col("licenses")
    return unwrap_row(
        scanned_df,
        license_sentences=sentence_ids,
        licenses=licenses,
        license_terms=_classify_terms(licenses, sentence_ids),
    )


def extract_sentence_ids(text: Column) -> Column:
    """Return the identifiers of the licence sentences in ``text``. Texts without a licence keyword skip splitting."""

    def extract_ids(lower: Column) -> Column:
        sentences = transform(
            F.filter(split(lower, _SENTENCE_END), _has_license_keyword), _normalise
        )
        return when(
            _has_license_keyword(lower),
            flatten(transform(sentences, _match_sentence_patterns)),
        ).otherwise(array())

    return evaluate_once(F.lower(text), extract_ids)


def match_rules(sentence_ids: Column) -> Column:
    """Return the licences whose rules match consecutive ``sentence_ids``, in order of appearance."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for license_id, rule in RULES:
        token_patterns = (
            f"(?:<{re.escape(token.rstrip('?'))}>)" + "?" * token.endswith("?")
            for token in rule.split()
        )
        sequence = regexp_replace(sequence, "".join(token_patterns), f"[{license_id}]")
    return when(
        size(sentence_ids) > 0, regexp_extract_all(sequence, lit(r"\[(.*?)\]"))
    ).otherwise(array())


def _has_license_keyword(lower: Column) -> Column:
    return lower.rlike("|".join(LICENSE_KEYWORDS))


def _normalise(sentence: Column) -> Column:
    cleaned = regexp_replace(
        regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\p{N}©.]+", " "
    )
    return replace(
        concat(lit(" "), trim(cleaned), lit(" ")), lit("licenc"), lit("licens")
    )


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the identifiers of all pattern matches in a sentence, since notices often omit full stops."""

    def get_pattern_id(phrase: Column) -> Column:
        return coalesce(
            *(
                when(phrase.rlike(f"^(?:{pattern})$"), key)
                for key, pattern in SENTENCE_PATTERNS.items()
            )
        )

    def get_pattern_ids(phrases: Column) -> Column:
        is_unknown = (size(phrases) == 0) & sentence.rlike(
            f" (?:{LEGAL_WORDS_PATTERN}) "
        )
        return when(is_unknown, array(lit(UNKNOWN))).otherwise(
            transform(phrases, get_pattern_id)
        )

    return evaluate_once(
        regexp_extract_all(
            sentence, lit(f" ({'|'.join(SENTENCE_PATTERNS.values())})(?= )")
        ),
        get_pattern_ids,
    )


def _extract_spdx_ids(text: Column) -> Column:
    expressions = array_join(regexp_extract_all(text, lit(_SPDX_TAG)), " ")
    return regexp_extract_all(expressions, lit(_SPDX_NAME), 0)


def _resolve_licenses(sentence_ids: Column, spdx_ids: Column) -> Column:
    def apply_fallback(licenses: Column) -> Column:
        is_rights_reserved = (size(licenses) == 0) & array_contains(
            sentence_ids, "rights_reserved"
        )
        return when(is_rights_reserved, array(lit(RIGHTS_RESERVED))).otherwise(licenses)

    return evaluate_once(
        sort_array(array_union(match_rules(sentence_ids), spdx_ids)), apply_fallback
    )


def _classify_terms(licenses: Column, sentence_ids: Column) -> Column:
    def any_matches(pattern: str) -> Column:
        return exists(licenses, lambda license_id: license_id.rlike(pattern))

    has_legal_text = (size(licenses) > 0) | (size(sentence_ids) > 0)
    return coalesce(
        *(
            when(any_matches(pattern), category)
            for category, pattern in CATEGORY_PATTERNS.items()
        ),
        when(has_legal_text, UNKNOWN),
    )
