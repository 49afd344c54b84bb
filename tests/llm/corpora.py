"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "salt key row place others size draw weight target copies document fingerprint component "
    "text_hash content kept bucket held_out n_tokens ids score spans excerpt"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed ing tion".split(),
    "bb": "sch ein ung keit ge ver ü ß lich zu".split(),
    "cc": "ко на ли ст во ра ни ет ов ый".split(),
}


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "aa", ""),
    (4, "One", "aa", "web"),
    (5, "ONE  two\tthree", "aa", "web"),
    (6, "ONE two\nthree", "aa", None),
    (6, "ONE two\nthree", "aa", None),
    (6, generate_text(40, 1, "bb"), "bb", "books"),
    (None, generate_text(50, 2), "aa", "books"),
    (None, "ONE two three", None, "books"),
    (-7, " Élan ÉLAN 😀\x00 ▁ a▁ b <s> <|endoftext|>\x1c\x85 ", "aa", "Web"),
    (8, "12 34 -- !!", "aa", "😀"),
    (9, generate_text(120_000, 3), "aa", "web"),
    (10, "ab" * 100_000, "aa", "￿"),
    (2**62, generate_text(30, 4, "cc"), "cc", "web"),
]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text, lang, source)` rows. Trailing fields are optional."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions and extra conflicting columns."""
    documents_df = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return documents_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the `documents` table in `data_dir` as a list of tuples."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
