"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "size",
        "line",
        "number",
        "site",
        "removed",
        "position",
        "copies",
        "block",
        "part",
    ),
    *(
        "label",
        "level",
        "guess",
        "holder",
        "node",
        "fingerprint",
        "kept",
        "contaminated",
        "threshold",
        "canonical",
    ),
    *("possible", "sentences", "score", "a.b", "back`tick"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text of random alphabetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aeioustnrl"[int(digit)] for digit in str(rank)) + "k" for rank in ranks
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source`` values."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def keeps_clashing_columns(df: DataFrame) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, duplicates and unusual characters."""
    rng = random.Random(1)
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\x0b\x0c", "en", None),
        (None, "a row without any id at all", "en", "web"),
        (None, None, None, None),
        *[(-4, "this very row comes twice in the table", "en", "news")] * 2,
        (-5, "one id with a first text", "en", "news"),
        (-5, "and the same id with quite another", "en", ""),
        (
            -6,
            "ÉCOLE École école \x00 no\xa0break 😀😀 line\u2028separator \x1c\x85",
            "fr",
            "wéb",
        ),
        (-7, generate_text(rng, 120_000), "en", "web"),
        (-8, "x" * 300_000, "en", "web"),
        (2**63 - 1, "short", "en", "web"),
    ]
