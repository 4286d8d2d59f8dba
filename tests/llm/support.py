"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_in_duckdb

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    address content copies draw epoch fingerprint id key label line matches node position queue record removed row_id
    score Shard size slot spans taken toxic _range _spread
""".split() + ["odd.name"]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        f"w{rng.randrange(vocab_size):x}" + "é" * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, items: Sequence[str], num_edits: int, alphabet: Sequence[str]
) -> list[str]:
    """Return a copy of ``items`` with ``num_edits`` random insertions, substitutions or deletions."""
    items = list(items)
    for _ in range(num_edits):
        index, (num_inserted, num_deleted) = rng.randint(0, len(items)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        items[index : index + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return items


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.encode().lower().decode() if lower else text)


def edit_distance(left: Sequence, right: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``left`` to ``right``, or to its closest substring if ``anywhere``."""
    previous_row = [0 if anywhere else j for j in range(len(right) + 1)]
    for i, left_item in enumerate(left, start=1):
        current_row = [i]
        for j, right_item in enumerate(right):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                    previous_row[j] + (left_item != right_item),
                )
            )
        previous_row = current_row
    return min(previous_row) if anywhere else previous_row[-1]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 40)
    other_text = random_text(rng, 30)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\r\x0b\x0c ", "b"),
        (9004, "one", "b"),
        (9005, "ONE", "b"),
        (9006, "no break \x00 nul 😀 Ünï", "é"),
        (9007, random_text(rng, 30_000), "a"),
        (9008, "x" * 100_000, "a"),
        (9009, duplicate_text, "a"),
        (9009, duplicate_text, "a"),
        (9009, other_text, None),
        (None, other_text, "b"),
        (None, None, None),
        (-(2**63), random_text(rng, 20), "a"),
    ]


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a cached DataFrame of documents that includes all ``CONFLICTING_COLUMNS``. Rows may omit the source."""
    documents = spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], SCHEMA
    ).coalesce(2)
    return documents.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    ).cache()


def assert_agrees_with_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` matches DuckDB's types and rows for ``sql``, comparing only the query's columns."""
    expected_dtypes, expected_rows = run_in_duckdb(folder, sql)
    actual = result.select([name for name, _ in expected_dtypes])
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual.collect(), expected_rows)
