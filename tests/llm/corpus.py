"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

COLUMNS = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an ing ed ly wh st ou the and",
    "de": "sch ung ein ch keit ü ß pf ver tz ach ie",
    "fr": "eau é è que oi ment ç aux eux elle ai ré",
    "ru": "ст но то на ен ов ни ра во ко щи жы",
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """id variant key found result row verdict score size copies copy rank digest n_words
    kept_text kept_bytes removed leaks pii_spans words rest a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 ...",
    "\0\0 \x85 😀",
    "é" * 300,
    "a " * 300,
]


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text, seed, edit_rate):
    """Replace, drop or insert a word after each word with probability ``edit_rate``."""
    rng, words = random.Random(seed), []
    for word in text.split():
        edits = [
            [generate_text(rng.random(), 1)],
            [],
            [word, generate_text(rng.random(), 1)],
        ]
        words += rng.choice(edits) if rng.random() < edit_rate else [word]
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from texts (ids by position) or tuples (padded with nulls)."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = spark.createDataFrame([(*row, None, None)[:4] for row in rows], COLUMNS)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS * clashing)
    )


def ids(docs):
    return sorted(
        (row[0] for row in docs.select("doc_id").collect()),
        key=lambda i: (i is None, i),
    )
