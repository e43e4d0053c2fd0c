"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "  It's   what we'll\n\n'd 12 345,6 !? \r\n",
    "É é   no break   \x1c\x85 \x00 漢字 かな 🙂🙂 ﻿ ▁x",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> <|endoftext <unk> <s>",
    "x" * 3000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted label size weight target taken copies draw digest chunk bucket others row document place tie "
    "fingerprint component_id root n n_words n_removed removed n_tokens token_ids pieces passages tree host a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic words grouped into sentences and paragraphs."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrt")
    separators = [" "] * 30 + [", ", ". ", ". ", ".\n"]
    parts = (
        str(int(vocab_size ** rng.random())).translate(digits_to_letters)
        + "s"
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows) -> DataFrame:
    """Create a `documents` DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (row[0], row[1], None, row[2] if row[2:] else None, len(row[1] or ""))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    extra_rows = [
        (50, generate_text(1, 60_000)),
        (51, generate_text(2, 40)),
        (51, generate_text(2, 40)),
        (51, generate_text(3, 40)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, generate_text(4, 40)),
        (None, generate_text(5, 40)),
        (None, None),
    ]


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())
