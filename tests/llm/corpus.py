"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "en er ch ein sch ung ge be keit ü ö tz pf ß".split(),
    "fr": "é è ou ai eau eux oi que elle ment ç on tre".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 34 !!",
    "a\x00b a\x00 a \x00",
    "İstanbul ẞ Σίσυφος\u00a0x\u2028y 😀😀 日本語",
    "x" * 5_000,
    generate_text("long", 30_000),
]

EDGE_CASE_ROWS = [
    *[(900 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)],
    (920, generate_text(920, 70), None, None),
    (None, generate_text(921, 70), "en", "odd"),
    (None, None, None, None),
    *[(922, generate_text(922, 70), "en", "odd")] * 2,
    (923, generate_text("first", 70), "en", "odd"),
    (923, generate_text("second", 70), "en", "odd"),
]

_INTERNAL_COLUMN_NAMES = "id key row size count offset _key _rank _tie _range _record _place _removed _key_length a.b".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in _INTERNAL_COLUMN_NAMES]
    )


def assert_clashing_columns_intact(rows: list) -> None:
    assert rows
    assert all(row[name] == "mine" for row in rows for name in _INTERNAL_COLUMN_NAMES)
