"""Tests for the co-trained classifier: held-out performance and the effect of pseudo-labels."""

import random

import numpy as np

from blotter.llm import logistic
from blotter.llm.frames import read_table
from blotter.llm.quality_classifier import TrainingConfig, train
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    labels = rng.random(len(features)) < logistic.sigmoid(features @ weights)
    fitted = logistic.fit(
        logistic.SparseRows.of_dense(features), labels, np.zeros(3), 0.1
    )
    assert np.abs(fitted - weights).max() < 0.1


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train(docs, labels.filter("doc_id % 4 > 0"))
    held_out = (
        model.score(docs).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    )
    assert (
        np.mean([(row.junk_probability - 1 + row.quality) ** 2 for row in held_out])
        < 0.02
    )
    assert (
        np.mean([row.kept for row in held_out if row.quality and not row.toxic]) >= 0.98
    )
    assert np.mean([not row.kept for row in held_out if row.toxic]) >= 0.5
    assert len(model.exchanged) == 3 and all(model.exchanged)


def test_metadata_view_learns_unlabelled_source_from_content_pseudo_labels(spark):
    def make_text(seed, is_junk):
        return corpus.random_text(seed, 60).replace(" ", " $$$ " if is_junk else " ")

    rng = random.Random(0)
    labelled = [(n, "spam" if n % 2 else "books", n % 2) for n in range(200)]
    unlabelled = [
        (n, "more spam" if n % 2 else "news", n % 2) for n in range(200, 1000)
    ]
    rows = [
        (n, make_text(n, is_junk), "en", source, rng.randrange(1000))
        for n, source, is_junk in labelled + unlabelled
    ]
    docs = spark.createDataFrame(rows, corpus.SCHEMA)
    labels = spark.createDataFrame(
        [(n, 1 - is_junk, 0) for n, _, is_junk in labelled], LABELS_SCHEMA
    )
    same_text_rows = [
        (0, make_text(0, False), "en", source, 500) for source in ("more spam", "news")
    ]

    def compute_junk_probability_ratio(rounds):
        model = train(docs, labels, training=TrainingConfig(rounds=rounds))
        spam, news = model.score(
            spark.createDataFrame(same_text_rows, corpus.SCHEMA)
        ).collect()
        return spam.junk_probability / news.junk_probability

    assert compute_junk_probability_ratio(0) == 1
    assert compute_junk_probability_ratio(2) > 5


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, corpus.random_text(n, 60) + " | #" * 60 * (n % 2)) for n in range(60)]
    null_metadata_df = spark.createDataFrame(
        [(9100, "plain words", None, None, None)], corpus.SCHEMA
    )
    docs = corpus.make_documents(spark, rows + corpus.edge_case_rows()).union(
        null_metadata_df
    )
    edge_case_labels = [
        (None, 0, 1),
        (0, 0, None),
        (9001, None, None),
        (9005, 1, 0),
        (777, 0, 1),
    ]
    labels = spark.createDataFrame(
        [(n, 1 - n % 2, 0) for n in range(60)] + edge_case_labels, LABELS_SCHEMA
    )
    docs = corpus.with_clashing_columns(docs)
    result = (
        train(docs, labels, training=TrainingConfig(rounds=1)).score(docs).collect()
    )
    assert len(result) == docs.count() and corpus.preserves_clashing_columns(result)
    assert all(0 <= row.score <= 1 and row.toxic_probability == 0 for row in result)
    assert {row.doc_id for row in result if not row.kept} - {9009} == set(
        range(1, 60, 2)
    )


def test_rejects_nothing_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    for rows in ([], corpus.edge_case_rows()):
        docs = corpus.make_documents(spark, rows)
        assert train(docs, labels).keep(docs).count() == len(rows)
