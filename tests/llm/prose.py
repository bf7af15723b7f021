"""Synthetic text helpers for the tests. No word, text or credential in these tests is real."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row_key unwanted _unwanted repeated redacted digest group node score kept label words seed
    position length number count size shard evidence host path held_out row unit item_id
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(5, 12))) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def documents(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    docs = create_dataframe(spark, rows, schema)
    return docs.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs.columns
        }
    )


def sort_by_repr(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)
