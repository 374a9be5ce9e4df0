"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": "ka ki ko ma mi mo ta ti to na".split(),
    "bb": "sch ber ung ein lich tz ä ö en ge".split(),
    "cc": "ра бо ти на ве сто ли ко жи ду".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key id owner size rate place cut tilt target copies weight section before model language "
    "kept score spans ids tokens component band part chat variant draw count bucket n_words"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> dict:
    return dict(
        doc_id=doc_id, text=text, lang=lang, source=source, n_chars=len(text or "")
    )


def make_documents(texts: list[str | None], first: int = 0, **columns) -> list[dict]:
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, blank or very long text, unusual whitespace and duplicates."""
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "two words",
        "two\nwords ",
        "1234 ?!",
        "no\u00a0break\u2003em\x1cfile\x85next",
        "nul\0 nul\0\0 nul",
        "ÉTÉ été İ ΟΔΟΣ 珈琲 🎧",
        "line one\nline one\n\n \n \nline one\r\nline one",
        "la " * 300,
        "x" * 70_000,
        generate_text(rng, 40_000),
        generate_text(rng, 80, "bb"),
    ]
    rows = make_documents(texts, first=-1_000)
    duplicate_row = make_document(2**63 - 1, generate_text(rng, 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        make_document(-(2**63), generate_text(rng, 60), lang=None, source=None)
        | {"n_chars": None},
        make_document(None, generate_text(rng, 60)),
        make_document(None, None, None, None),
        make_document(-7, generate_text(rng, 60)),
        make_document(-7, generate_text(rng, 60)),
    ]


def documents(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a dotted name and a map column."""
    extra_columns = {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "a.b"]}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})
