"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = (
    "ba",
    "do",
    "fi",
    "gu",
    "ka",
    "le",
    "mo",
    "nu",
    "pi",
    "ra",
    "so",
    "te",
    "vi",
    "zo",
)


def generate_words(
    seed: int, count: int, syllables: Iterable[str] = _SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentences(seed: int, count: int) -> list[str]:
    words = generate_words(seed, 9 * count)
    return [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, len(words), 9)
    ]


def generate_text(seed: int, n_lines: int = 6) -> str:
    return "\n".join(generate_sentences(seed, n_lines))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "\n\nTwo  words\r\n"),
    (6, "no\u00a0break\u2003here \x00 \x1c \x85 😀😀 İß 漢字。次の文。"),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(7)),
    (None, None),
    (-(2**63), generate_text(9)),
    (2**63 - 1, generate_text(9)),
    (10, generate_text(10, 6000)),
    (11, "x" * 200_000),
    (12, "again and again\n" * 3000),
]


def corpus(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return make_dataframe(spark, DOCS_SCHEMA, *enumerate(texts))


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns that collide with output and intermediate names, plus one that needs quoting."""
    conflicting = (
        *columns,
        "row_key",
        "row",
        "n_rows",
        "copies",
        "count",
        "repeat_no",
        "a.b`c",
    )
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in dict.fromkeys(conflicting))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
