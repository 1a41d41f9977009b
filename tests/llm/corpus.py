"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "doc",
        "size",
        "node",
        "group",
        "kept",
        "words",
        "n_words",
        "score",
        "ids",
    ),
    *(
        "start",
        "length",
        "offset",
        "rank",
        "shard",
        "leaf",
        "spans",
        "host",
        "path",
        "verdict",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "one two  three\tfour",
    "\u00c9t\u00e9 \u212a \u0130 no\u00a0break \u4e2d\u6587 \U0001f600 nul\x00byte \x1c\x85 end",
    "x" * 70_000,
    "again " * 300,
)


def generate_words(rng: Random, n_words: int, vocab_size: int = 3000) -> list[str]:
    """Generate random words of varying length with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join("aeinorstul"[int(digit)] for digit in str(n)) * (1 + n % 4)
        for n in word_ids
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def assign_doc_ids(
    texts: Iterable[str | list[str] | None], seed: int = 0
) -> list[Document]:
    """Pair each text with a random ID, so that IDs are neither consecutive nor in row order."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return list(zip(Random(seed).sample(range(-5, 3 * len(texts)), len(texts)), texts))


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return add_conflicting_columns(table(spark, "doc_id long, text string", rows))


def read_documents(data_dir: str) -> list[Document]:
    arrow_table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
