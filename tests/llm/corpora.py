"""Test corpus builders. All texts are synthetic."""

import random
import re

from cardsieve.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 ...",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE} spaces\x85  stay\x1c inside",
    "\x00 ÉCOLE école İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 😀 漢字",
    "<|endoftext|> <| |> it's 'll",
    "x" * 3000,
    "la " * 3000,
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "count",
    "start",
    "score",
    "tags",
    "label",
    "ids",
    "row",
    "others",
    "cut",
    "odd.name",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é")
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(words, num_edits, seed):
    """Return a copy of ``words`` with up to ``num_edits`` substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return words


def make_corpus(spark, texts, **extra_types):
    """Build a corpus with conflicting columns from ``{doc_id: text}`` or ``(doc_id, text, ...)`` rows."""
    column_types = {"doc_id": "bigint", "text": "string", **extra_types}
    rows = texts.items() if isinstance(texts, dict) else texts
    records = [
        dict(zip(column_types, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "kept")
        for row in rows
    ]
    return create_small_dataframe(
        spark, records, column_types | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    ).coalesce(3)


def index_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
