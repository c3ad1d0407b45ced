"""Synthetic documents for the corpus operator tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

CONFLICTING_COLUMNS = (
    "row_id",
    "row_version",
    "_joined_row_id",
    "group",
    "size",
    "draw",
    "line",
    "count",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba be bi ko ku la lé mi mo na ni or pa ra ri sa su ta ti ün ve za".split()


def generate_text(seed, n_words):
    """Generate deterministic text from random pseudowords that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


EDGE_CASE_DOCUMENTS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c\n", "web"),
    (4, "one", ""),
    (5, "Two WORDS", "web"),
    (6, "Grüße\u00a0aus\u2003KÖLN 😀 #1 <b>&|$%*\n\x00\x1c\x85", "wéb"),
    (7, generate_text(7, 80), "news"),
    (7, generate_text(7, 80), "news"),
    (7, generate_text(8, 80), "news"),
    (None, generate_text(7, 80), None),
    (None, generate_text(9, 70), "news"),
    (-(2**63), "same line\nsame line\n\n\nsame line", "web"),
    (2**63 - 1, generate_text(10, 30_000), "books"),
    (11, generate_text(10, 30_000), "books"),
]
