"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string

from starloom.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "version",
    "document",
    "lines",
    "blocks",
    "wanted_by",
    "_key",
    "state",
    "row",
    "a.b",
)
CONFLICTING_SCHEMA = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=1_000_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, width):
    words = split_on_whitespace((text or "").translate(_LOWER_CASE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    schema = f"doc_id bigint, text string, {CONFLICTING_SCHEMA}"
    return create_small_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(3)


def collect_results(df, *columns):
    """Assert that the pass-through columns are unchanged and return ``columns`` as sorted tuples."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return in_order(tuple(row[name] for name in columns) for row in rows)


def in_order(rows):
    return sorted(rows, key=repr)
