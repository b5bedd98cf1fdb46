"""Small test corpora. All texts, addresses and keys in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import create_local_dataframe
from tests.support import data_dir

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  TWO\tthree\r\nfour\x0b five ",
    "  leading and trailing  ",
    "ÄÖ é́ 漢字 😀 \u00a0wide\u2003space\x00nul",
    "it's 12,345.6 -- \"quoted\" (so) don't",
]

# Column names that the operators also use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "cell",
        "count",
        "digest",
        "end",
        "ids",
        "item",
        "key",
        "kind",
        "label",
        "lot",
    ),
    *(
        "row",
        "score",
        "segment",
        "size",
        "spans",
        "start",
        "term",
        "value",
        "weight",
        "word",
    ),
    "_salt",
    "odd.name",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    syllables = ["ba", "de", "fi", "go", "hu", "ja", "ke", "li", "mo", "nu"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_edge_case_rows(first_id: int = 1000) -> list[Row]:
    """Return rows covering each edge-case text, a very long text, a duplicate row and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(99, 150_000)], first_id))
    return [*rows, rows[5], (None, "no id at all"), (None, None)]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(num_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_synthetic_rows(table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a synthetic table at the smallest scale factor, as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir('sf0.001')}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
