"""Helpers for building small test corpora. All texts, names and keys in these tests are synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "size",
    "copies",
    "key",
    "node",
    "part",
    "label",
    "removed",
    "secrets",
    "unit",
    "place",
    "row",
    "bucket",
    "target",
    "first",
    "group",
    "n_words",
    "Component_ID",
    "_result",
    "_key",
    "_rank",
    "_kept",
    "_size",
    "_sample",
    "_first",
    "_length",
    "a.b",
)
SENTINEL_VALUE = "the caller's"


def make_text(seed: object, n_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate text from a fixed vocabulary over ``alphabet``, with Zipf-like word frequencies."""
    vocab_rng = random.Random(alphabet)
    syllables = ["".join(vocab_rng.choices(alphabet, k=2)) for _ in range(30)]
    vocabulary = [
        "".join(vocab_rng.choices(syllables, k=1 + rank % 4)) for rank in range(1500)
    ]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    return " ".join(random.Random(str(seed)).choices(vocabulary, weights, k=n_words))


def corpus(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids from 0) or tuples of leading column values."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    duplicate_row = (1004, make_text("repeated", 120), "aa", "web", 1)
    return [
        (1000, None, "aa", "web", None),
        (1001, "", None, None, 0),
        (1002, " \t\r\n\x0b\x0c", "aa", "blank", 6),
        (1003, make_text("long", 30_000), "aa", "books", None),
        duplicate_row,
        duplicate_row,
        (1005, make_text("one", 90), None, "web", 5),
        (1005, make_text("other", 90), "aa", None, 5),
        (None, make_text("nameless", 100), "aa", "web", 7),
        (None, None, None, None, None),
        (1006, "x" * 70_000, "aa", "books", 70_000),
        (1007, "Ünï\u00a0cödé \U0001f600\x00 \u2028 e\u0301", "aa", "Web", 16),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(SENTINEL_VALUE) for name in CONFLICTING_COLUMNS})


def make_edge_case_corpus(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    return with_conflicting_columns(
        corpus(spark, [*make_edge_case_rows(), *extra_rows])
    )


def passed_through(result: DataFrame, *overwritten: str) -> list[dict]:
    """Collect the rows of ``result``, asserting that all extra columns except ``overwritten`` are unchanged."""
    rows = collect_rows(result)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert rows and all(
        row[name] == SENTINEL_VALUE
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
    return rows


def index_by_doc_id(result: DataFrame | list[dict]) -> dict:
    return {
        row["doc_id"]: row
        for row in (collect_rows(result) if isinstance(result, DataFrame) else result)
    }
