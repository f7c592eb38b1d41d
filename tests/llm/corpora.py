"""Small test corpora. All text, credentials and personal data here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.frames import literal_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row size start end count n_rows kept owner stratum spans first host lane".split()


def prose(seed: object, n_words: int) -> str:
    """Generate seeded random text in which words rarely repeat."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows.

    The result has up to three partitions and includes `CONFLICTING_COLUMNS`.
    """
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        literal_frame(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", None),
    (9003, " \t\r\n\x0b\x0c", None, ""),
    (9004, "one", "de", "web"),
    (9005, "Σίσυφος İstanbul é ́x y 語彙 😀\x00 <|endoftext|> it's", "el", "web"),
    (9006, prose("very long", 90_000), "en", "books"),
    (9007, prose("repeated row", 90), "en", "web"),
    (9007, prose("repeated row", 90), "en", "web"),
    (9008, prose("one id", 90), "en", "web"),
    (9008, prose("two texts", 90), "en", None),
    (None, prose("no id", 90), "en", "web"),
    (-(2**63), prose("lowest id", 20), "en", "web"),
]
