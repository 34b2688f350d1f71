"""Tests for text statistics against a reference, and learned rules on known and held-out labels."""

import random
import re
from collections import Counter

from blotter.llm import queries
from blotter.llm.frames import read_table
from blotter.llm.quality_rules import Condition, Rule, apply_rules, learn_rules
from blotter.llm.text_statistics import COUNT_COLUMNS, with_statistics
from tests.llm import corpus


def reference_text_stats(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", " \n", "<é> "], k=n)) for n in range(90)
    ]
    rows = [
        *enumerate(texts),
        *corpus.edge_case_rows(),
        (1, "x " * 40_000),
        (2, "x " * 8),
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    result = apply_rules(with_statistics(docs), []).collect()
    assert len(result) == len(rows) and corpus.preserves_clashing_columns(result)
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_text_stats(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words
        )
        assert row.kept != row.base_failed


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = random.Random(0)
    samples = [
        (n, 100, 0, *(rng.randrange(10) / 10 for _ in "abc")) for n in range(3000)
    ]
    ground_truth = {
        n: a > 0.65 and b < 0.45 or c > 0.85 for n, _, _, a, b, c in samples
    }
    labels = [
        (n, int(is_junk == (rng.random() < 0.03)))
        for n, is_junk in ground_truth.items()
        if n < 2000
    ]
    schema = (
        "doc_id long, n_words long, n_repeat_words long, a double, b double, c double"
    )
    statistics = spark.createDataFrame(samples, schema)
    labels_df = spark.createDataFrame(
        [*labels, (None, 0), (2500, None)], "doc_id long, quality int"
    )

    rules = learn_rules(statistics, labels_df, features=["a", "b", "c"])
    assert [{condition.feature for condition in rule.conditions} for rule in rules] == [
        {"a", "b"},
        {"c"},
    ]
    held_out = apply_rules(statistics.filter("doc_id >= 2000"), rules).collect()
    assert sum(row.kept != ground_truth[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_reports_first_matching_rule(spark):
    rules = [Rule((Condition("n_words", True, threshold),)) for threshold in (50, 30)]
    docs = corpus.make_documents(
        spark, [(n, corpus.random_text(n, n)) for n in (30, 31, 51)]
    )
    result = apply_rules(with_statistics(docs), rules).orderBy("doc_id").collect()
    assert [row.rule for row in result] == [None, "n_words > 30", "n_words > 50"]


def test_learns_no_rules_from_empty_or_degenerate_input(spark):
    labels = spark.createDataFrame(
        [(9005, 1), (9005, 0), (9001, 0)], "doc_id long, quality int"
    )
    for rows in ([], corpus.edge_case_rows()):
        assert (
            learn_rules(with_statistics(corpus.make_documents(spark, rows)), labels)
            == []
        )


def test_rules_generalize_to_held_out_documents(spark, data_dir):
    statistics = with_statistics(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels")
    predictions = apply_rules(
        statistics, learn_rules(statistics, labels.filter("doc_id % 3 > 0"))
    )
    held_out = (
        predictions.join(labels, "doc_id")
        .filter("doc_id % 3 = 0 AND NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.quality for row in held_out) >= 0.98 * len(held_out)
    assert not all(row.kept for row in held_out)


def test_report_matches_reference_statistics(spark, data_dir):
    texts = corpus.read_sample_table(data_dir, "documents", "doc_id", "text")
    result = queries.learned_quality_rules(spark, data_dir).collect()
    assert sorted(row[:6] for row in result) == sorted(
        (n, *reference_text_stats(text)) for n, text in texts
    )
