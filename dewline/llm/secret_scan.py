"""Secret scanning that classifies matches by how widely their values occur in the corpus.

A regex cannot distinguish a leaked key from an example in a vendor's tutorial, but owner counts can: an example key
appears under many owners, a leaked key under only one. The scan outputs SHA-256 digests, never raw secret values.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from dewline.functions.columns import ColumnOrName, column
from dewline.llm.tables import limit_arrow_batch_size
from dewline.scratch import materialize_lookup, materialize

EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 50
MIN_ENTROPY = 3.0


class SecretDetector(NamedTuple):
    """A regex for one kind of secret. ``group`` captures the value; values shorter than ``min_length`` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments, access key ids and long hexadecimal strings, then the published formats of common credentials.
DETECTORS = (
    SecretDetector(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}"),
    SecretDetector("hex", r"[0-9a-f]{24,}"),
    SecretDetector("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretDetector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretDetector("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretDetector("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretDetector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{20,})", 1),
    SecretDetector("url", r"://[^\s/:@]+:([^\s/@]{6,})@", 1),
    SecretDetector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END [A-Z ]*PRIVATE KEY-----",
        1,
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|123456|abcdef",
    re.IGNORECASE,
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "value_end": pa.int32(),
            "digest": pa.string(),
            "entropy": pa.float64(),
            "placeholder": pa.bool_(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repos: int = EXAMPLE_REPOSITORIES,
    min_entropy: float = MIN_ENTROPY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, with secrets sorted by start offset, then :data:`DETECTORS` order.

    Each secret has a ``kind``, the ``start`` and ``end`` offsets of the match and of the value (in code points, end
    exclusive), the value's ``digest`` and ``entropy`` in bits per character, the number of ``repositories`` and
    ``owners`` with that value across the corpus, and a ``verdict``:

    - ``example``: has at least ``min_example_owners`` owners, or multiple owners and at least ``min_example_repos``
      repositories;
    - ``weak``: matches a placeholder pattern or has entropy below ``min_entropy``;
    - ``live``: looks real and has a single owner, regardless of repository count;
    - ``shared``: looks real and has a few owners, e.g. forks of a repository with a leaked key.

    Each detector returns its leftmost non-overlapping matches. All input rows are preserved, including duplicates,
    and null text yields no secrets. Null owners count as one owner, and null repositories as one repository per owner.
    """
    limit_arrow_batch_size(docs.sparkSession)
    repo_key = struct(
        column(owner).alias("owner"), column(repository).alias("repository")
    ).alias("holder")
    find_candidates_udf = arrow_udf(_find_candidates, from_arrow_type(_CANDIDATES_TYPE))
    scanned = docs.select(
        "doc_id",
        repo_key,
        find_candidates_udf(make_valid_utf8("text")).alias("candidates"),
    )
    scanned = materialize(scanned.withColumn("row_id", monotonically_increasing_id()))

    candidates = scanned.select(
        "row_id", "doc_id", "holder", posexplode("candidates").alias("place", "secret")
    )
    candidates = candidates.withColumn("digest", col("secret.digest"))
    multi_repo_counts = materialize_lookup(
        _count_owners_and_repositories(candidates).where(col("repositories") > 1)
    )
    candidates = candidates.join(multi_repo_counts, "digest", "left").fillna(
        {"repositories": 1, "owners": 1}
    )

    secret = (
        col("secret")
        .withField("repositories", col("repositories"))
        .withField("owners", col("owners"))
    )
    secret = secret.withField(
        "verdict",
        _classify_candidate(min_example_owners, min_example_repos, min_entropy),
    )
    sorted_secrets = sort_array(
        collect_list(struct("place", secret.dropFields("placeholder").alias("secret")))
    )
    flagged = (
        candidates.groupBy("row_id", "doc_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
        .drop("row_id")
    )
    return flagged.union(
        scanned.where(size("candidates") == 0).select("doc_id", array())
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts per digest, aggregating in three stages to avoid skew from very common values."""
    distinct_repos = candidates.select(
        "digest", "holder.owner", "holder.repository"
    ).distinct()
    repos_per_owner = distinct_repos.groupBy("digest", "owner").count()
    return repos_per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _classify_candidate(
    min_example_owners: int, min_example_repos: int, min_entropy: float
) -> Column:
    num_owners = col("owners")
    num_repos = col("repositories")
    return (
        when(
            (num_owners >= min_example_owners)
            | ((num_owners > 1) & (num_repos >= min_example_repos)),
            "example",
        )
        .when(col("secret.placeholder") | (col("secret.entropy") < min_entropy), "weak")
        .when(num_owners == 1, "live")
        .otherwise("shared")
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Prefilter the batch in one Arrow regex pass, then extract candidates in Python from the few matching texts."""
    match_mask = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in DETECTORS)
    ).to_pylist()
    candidates = [
        _extract_candidates(texts[i].as_py()) if has_match else []
        for i, has_match in enumerate(match_mask)
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _extract_candidates(text: str) -> list[tuple]:
    candidates = []
    for kind, pattern, group, min_length in DETECTORS:
        for match in re.finditer(pattern, text, re.ASCII):
            value = "".join(match[group].split())
            if len(value) >= min_length:
                digest = hashlib.sha256(value.encode()).hexdigest()
                is_placeholder = _PLACEHOLDER.search(value) is not None
                candidates.append(
                    (
                        kind,
                        *match.span(),
                        *match.span(group),
                        digest,
                        _entropy(value),
                        is_placeholder,
                    )
                )
    return sorted(candidates, key=lambda candidate: candidate[1])


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
