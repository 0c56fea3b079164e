"""Small test corpora. All text is synthetic: random syllables in three invented languages."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

SYLLABLES = {
    "north": "th en st or ing er and wh ight ck".split(),
    "south": "ra mi co ción do ña lu se que ví".split(),
    "east": "ко ва ни ст ро жи ше ль ду бы".split(),
}

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = "score start length ids part rank word word_no listed_id redacted verdict low row place arc".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  spaces  ",
    "a\xa0b c \n d",
    "<|endoftext|> it's",
    "🚢 é́",
    "1 2\x00 3",
]


def prose(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with unique placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` rows, with extra columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = make_df(
        spark, "doc_id bigint, text string, lang string", padded_rows
    ).repartition(num_partitions, "doc_id")
    extra_cols = {name: F.lit("own") for name in ["source", *CLASHING_COLUMNS]}
    return docs_df.withColumn("n_chars", F.length("text").cast("long")).withColumns(
        extra_cols
    )


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()
