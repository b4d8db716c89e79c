"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylens.session import create_local_df
from tests.support import data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "block",
    "size",
    "score",
    "spans",
    "found",
    "held_out",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école\xa0straße 😊 日本語 \x00nul",
    "x" * 5000,
    "it's <|endoftext|> é 1,024.5\n\n\nİ ΟΔΟΣ.",
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Return (id, text) rows, followed by edge-case texts, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without any id at all")]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    df = create_local_df(spark, rows, f"doc_id long, text string{extra_ddl}").coalesce(
        3
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def tokenize_words(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    ascii_to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(ascii_to_lower))


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams; a non-empty input shorter than ``n`` gives a single tuple."""
    starts = range(max(len(words) - n + 1, 1)) if words else ()
    return [tuple(words[start : start + n]) for start in starts]
