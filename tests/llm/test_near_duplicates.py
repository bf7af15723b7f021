"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.minhash import SIGNATURE_TYPE, MinHasher, SimilaritySettings
from rollbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.prose import sort_by_repr, documents, generate_words, tokenize_words


def brute_force_near_duplicates(
    rows, shingle_size: int, min_percent: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= min_percent * len(a | b):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, other in zip(rows, groups)
            if other == group and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return sort_by_repr(expected)


def apply_random_edits(rng, words: list[str], num_edits: int) -> str:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_with_small_blocks(spark, chance, at_scale):
    original, passage, long_doc = (
        generate_words(chance, count) for count in (100, 60, 30_000)
    )
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        # Variants above and below the similarity threshold, plus many exact duplicates.
        *(
            apply_random_edits(chance, original, chance.randint(0, 4))
            for _ in range(90)
        ),
        *[" ".join(passage)] * 60,
        *(
            " ".join(passage + generate_words(chance, chance.randint(1, 30)))
            for _ in range(50)
        ),
        # A transitive chain whose first and last documents share no shingles.
        *(" ".join(unique_words[start : start + 60]) for start in range(100, 240, 4)),
        # One pair exactly at the threshold (17 of 20 shingles) and one just below it.
        *(
            " ".join(unique_words[start:end])
            for start, end in [(0, 22), (0, 19), (30, 51), (30, 48)]
        ),
        apply_random_edits(chance, long_doc, 0),
        apply_random_edits(chance, long_doc, 300),
        " ".join(long_doc[:20_000]),
        *[
            None,
            None,
            "",
            " \n",
            "Two Words",
            "two\x0bWORDS ",
            "two",
            "É",
            "é",
            "two\xa0words",
        ],
    ]
    rows = list(zip(chance.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, "only here"),
        (rows[2][0], "another text"),
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(3, 85), block_nodes=8
    )
    assert sort_by_repr(result.collect()) == brute_force_near_duplicates(rows, 3, 85)


def test_keeps_exactly_one_row_per_group(spark, chance):
    first, second, third = (generate_words(chance, 200) for _ in range(3))
    expected = [
        (1, apply_random_edits(chance, first, 0)),
        (5, apply_random_edits(chance, second, 0)),
        (8, None),
        (9, ""),
    ]
    expected += [
        (None, apply_random_edits(chance, third, 0)),
        (2, "an id of the first group"),
    ]
    duplicates = [
        (2, apply_random_edits(chance, first, 1)),
        (None, expected[0][1]),
        *expected[1:3],
        expected[4],
    ]
    docs = documents(spark, duplicates + expected)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sort_by_repr(row[:2] for row in result.collect()) == sort_by_repr(expected)


@pytest.mark.parametrize("shared, least, most", [(170, 0.98, 1.0), (100, 0.0, 0.0)])
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(shared, least, most):
    hasher = MinHasher(
        SimilaritySettings(shingle_words=1, min_percent=85, miss_probability=0.02)
    )
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size)).encode()
        for pair in range(500)
        for size in (200, shared)
    ]
    sketches = b"".join(hasher.sketch(text)[1] for text in texts)
    signatures = np.frombuffer(sketches, SIGNATURE_TYPE).reshape(1000, -1)
    a, b = hasher.survivors(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2), band=0
    )
    without_band_match, _ = hasher.survivors(signatures, a, b, band=hasher.bands)
    assert least <= (len(a) - len(without_band_match)) / 500 <= most


def test_rejects_unachievable_miss_probability():
    with pytest.raises(ValueError, match="too few"):
        MinHasher(SimilaritySettings(min_percent=5, hashes=16))
