"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  spaces,\ttab and\r\nline breaks \n\n end ",
    "It's THEY'RE we'll 12345 3.14 !!'s",
    "Éé ß İstanbul ΟΔΟΣ é ́mark ﬁ Ａ",
    "no  break  and　 wide \x85 spaces \x1c here",
    "漢字とかな 한글 😀👩‍👩‍👧 \x00 \U0010ffff",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    " " * 70 + "indented" + "a" * 90,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text that mixes pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "th er an re on at en nd ti es or te ing ly st ou".split()

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice("the of and to a in is that".split())
            if rng.random() < 0.35
            else pseudo_word
        )

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\nSo"])
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{seed}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a 60,000-word text, two ids with the same text, a duplicate row and a null id."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), prose(2), prose(2), prose(3)]
    return [*enumerate(texts), (len(texts) - 1, prose(3)), (None, prose(2))]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    conflicting_columns: Iterable[str] = (),
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with three partitions.

    Also adds a null column with a dot in its name, and any ``conflicting_columns`` to test name collisions.
    """
    extra_fields = [
        "`odd.name` string",
        *(f"{name} string" for name in conflicting_columns),
    ]
    padded_rows = [(*row, None, *["earlier"] * (len(extra_fields) - 1)) for row in rows]
    return make_df(
        spark, padded_rows, ", ".join(["doc_id long, text string", *extra_fields])
    ).repartition(3)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are empty, and omitted trailing columns are null."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            (*row, *[None] * (len(schema) - len(row))) for row in tables.get(name, ())
        ]
        pq.write_table(make_arrow_table(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_table(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus_dir, f"{name}.parquet")).to_pylist()
