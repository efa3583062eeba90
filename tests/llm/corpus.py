"""Synthetic test documents and related helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeboard.sources.tables import get_table_path
from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row _row _row_id _row_hash _source score size copies leaks node block tilt target statistics start end host "
    "template payload content original n_words scan digest rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "naïve 漢字 😀 é\x00x\x0by\x1cz",
    "x" * 70_000,
]


def prose(seed: object, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne su ra té vo pi dü an er".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "edit"
) -> str:
    """Replace the words at the given positions with ``replacement``."""
    positions = set(positions)
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows with edge-case texts, null IDs, a duplicate row and an ID shared by two different texts."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id + 50, prose("twice", 70))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 50, prose("other", 70)),
        (None, prose("nameless", 70)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, with conflicting columns added."""
    return with_conflicting_columns(
        table(spark, "doc_id LONG, text STRING", rows).repartition(3)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read columns of a sample table without Spark."""
    return list(
        zip(
            *pq.read_table(get_table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
