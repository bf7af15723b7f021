"""Tests for the quality classifier on held-out documents and for shrinkage of site priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality,
)
from rollbook.llm.queries import read_table
from tests.llm.prose import sort_by_repr, documents
from tests.support import create_dataframe, index_rows_by

PAGES_SCHEMA = "doc_id bigint, text string, site string, section string"


class StubEvidenceModel(QualityModel):
    """Stub model that parses each document's text as its evidence value."""

    def __init__(self):
        super().__init__(classifier=None, label_log_odds=0.0)

    def evidence(self):
        return F.col("text").try_cast("double")


def test_classifies_held_out_documents_accurately(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    model = train_quality(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = score_quality(docs, model, "source", "lang").join(labels, "doc_id")
    rows = scored_df.filter("doc_id % 3 = 0").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.15


def test_neutral_text_gets_site_prior_shrunk_by_sample_size(spark, chance):
    # Map (site, section) to its counts of clearly high-quality and low-quality documents.
    sites = {
        (f"site {n}", "/"): (good := chance.randint(5, 35), 40 - good)
        for n in range(20)
    }
    sites |= {
        ("good", "/"): (95, 5),
        ("good", "/new"): (0, 0),
        ("good", "/forum"): (2, 28),
        ("bad", "/"): (5, 95),
        ("hardly known", "/"): (0, 1),
        (None, None): (0, 0),
    }
    rows = [(doc_id, "0", *site) for doc_id, site in enumerate(sites)]
    for site, (good, bad) in sites.items():
        rows += [(None, "30", *site)] * good + [(None, "-30", *site)] * bad
    scored_df = score_quality(
        documents(spark, rows, PAGES_SCHEMA), StubEvidenceModel(), "site", "section"
    )
    rows_by_id = index_rows_by(scored_df.dropna(subset="doc_id"), "doc_id")
    scores = {site: rows_by_id[doc_id]["score"] for doc_id, site in enumerate(sites)}

    global_prior = (sum(good for good, _ in sites.values()) + len(sites) / 2) / len(
        rows
    )
    assert scores[None, None] == pytest.approx(global_prior)
    assert scores["bad", "/"] < 0.1 < 0.25 < scores["hardly known", "/"] < global_prior
    assert (
        scores["good", "/forum"] < 0.2 < global_prior <= scores["good", "/new"] + 1e-9
    )
    assert scores["good", "/"] > 0.9
    assert scored_df.filter("doc_id IS NULL AND kept != (evidence > 0)").isEmpty()


def test_new_path_inherits_host_prior(spark):
    rows = [(0, "0", "host 0", "/new"), (1, "0", "host 1", "/new")]
    for i in range(1200):
        host = i % 6
        section = i // 6 % 4
        is_typical = i >= 120
        evidence = 30 if is_typical == (host % 2 == 1) else -30
        rows.append((None, str(evidence), f"host {host}", f"/{section}"))
    scored_df = score_quality(
        documents(spark, rows, PAGES_SCHEMA), StubEvidenceModel(), "site", "section"
    )
    rows_by_id = index_rows_by(scored_df.dropna(subset="doc_id"), "doc_id")
    assert [rows_by_id[n]["score"] for n in (0, 1)] == pytest.approx(
        [0.1, 0.9], abs=0.01
    )


def test_drops_only_blank_texts_when_trained_without_labels(spark):
    expected = [
        (1, "word " * 200_000, "a", None),
        (2, "é", None, "/"),
        (2, "é", None, "/"),
    ]
    expected.append((None, "no id", "a", "/"))
    docs = documents(
        spark, [*expected, (2, None, "a", "/"), (None, " \n", "a", "/")], PAGES_SCHEMA
    )
    model = train_quality(
        docs, create_dataframe(spark, [(1, None)], "doc_id bigint, quality int")
    )
    filtered_df = drop_low_quality(docs, model, "site", "section")
    assert filtered_df.columns == docs.columns
    assert sort_by_repr(row[:4] for row in filtered_df.collect()) == sort_by_repr(
        expected
    )
