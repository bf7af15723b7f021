"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import re

import pytest

from rollbook.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.prose import sort_by_repr, documents, generate_words
from tests.support import create_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items) -> list[tuple]:
    expected = []
    for doc_id, text in set(rows):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item_text in items:
            item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
            size, item_vocab = min(len(item_words), 13), set(item_words)
            max_mismatches = 3 if size == 13 else 0
            windows = [
                (start, mismatches)
                for start in range(len(words) - size + 1)
                if size >= 6 and not item_vocab.isdisjoint(words[start : start + 4])
                for item_start in range(len(item_words) - size + 1)
                if (
                    mismatches := sum(
                        words[start + i] != item_words[item_start + i]
                        for i in range(size)
                    )
                )
                <= max_mismatches
            ]
            if windows:
                starts, mismatch_counts = zip(*windows)
                expected.append(
                    (
                        doc_id,
                        item_id,
                        min(starts),
                        max(starts) + size,
                        min(mismatch_counts),
                    )
                )
    return sort_by_repr(expected)


@pytest.fixture
def corpus(chance):
    items = [generate_words(chance, count) for count in (13, 14, 25, 40, 8, 6, 5)]
    texts = []
    for i in range(200):
        passage = list(chance.choice(items))[chance.choice([0, 0, 1]) :]
        for position in chance.sample(
            range(len(passage)), len(passage) * (i % 5) // 10
        ):
            passage[position] = "changed"
        prefix, suffix = (
            generate_words(chance, chance.choice([0, 0, 9])) for _ in range(2)
        )
        texts.append(
            chance.choice([" ", ",\n", " -- "]).join(prefix + passage + suffix)
        )
    texts += [" ".join(generate_words(chance, 20_000) + items[0]), None, "", "?!"]
    texts.append(" ".join(items[2]).replace("a", "A").replace("é", "É"))
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "a clean text"),
        (None, " ".join(items[1])),
    ]
    return rows, [*enumerate(map(" ".join, items)), (20, None), (21, "")]


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(max_broadcast_seeds=0)])
def test_overlaps_match_brute_force(spark, at_scale, corpus, rule):
    rows, items = corpus
    result = benchmark_overlaps(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), rule
    )
    expected = brute_force_contamination(rows, items)
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    assert sort_by_repr(result.collect()) == expected


def test_drops_only_contaminated_rows(spark, corpus):
    rows, items = corpus
    docs = documents(spark, rows)
    result = drop_contaminated(
        docs, create_dataframe(spark, items + items, ITEMS_SCHEMA)
    )
    assert result.columns == docs.columns
    expected = [row for row in rows if not brute_force_contamination([row], items)]
    assert sort_by_repr(row[:2] for row in result.collect()) == sort_by_repr(expected)


def test_empty_benchmark_returns_no_overlaps(spark, corpus):
    assert (
        benchmark_overlaps(
            documents(spark, corpus[0]), create_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("11111",))
