"""Small test corpora built from synthetic words."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"]
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key row rest added bundle shard node class digest words block rank position seed lot length "
    "start offset score spans kept grade fingerprint n_words payload original others was_null a.b"
).split()


def words(seed: object, count: int) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, positions: list[int]) -> str:
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"changed{position}"
    return " ".join(tokens)


def make_documents_df(rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id, text`` and, optionally, ``lang``."""
    return make_df(rows, "doc_id long, text string, lang string")


def with_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def edge_case_rows() -> list[tuple]:
    """Return null, empty and very long texts; null, extreme and duplicate ids; a duplicate row."""
    shared_text = random_text("shared", 90)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "!!! ... 123"),
        (5, "玩家 😀 Zoë İ\x00x"),
        (6, f"{random_text('long', 30_000)} {shared_text}"),
        (7, random_text("twice", 80)),
        (7, random_text("twice", 80)),
        (8, random_text("one text", 70)),
        (8, random_text("another text", 70)),
        (None, f"{shared_text} {random_text('no id', 70)}"),
        (None, None),
        (-(2**63), f"{random_text('lowest', 70)}\r\n{shared_text}"),
        (2**63 - 2, random_text("one text", 70)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def read_documents(site: str) -> list[tuple]:
    table = pq.read_table(f"{site}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
