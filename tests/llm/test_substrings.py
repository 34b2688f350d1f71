"""Tests for seed-and-extend substring deduplication against a brute-force n-gram lookup."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from blotter.llm import queries
from blotter.llm.substrings import remove_repeated_passages
from tests.llm import corpus


def brute_force_kept_words(rows, size):
    seen, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words = corpus.split_words(text)
        ngrams = [
            " ".join(words[pos : pos + size]) for pos in range(len(words) - size + 1)
        ]
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(size)
        }
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(ngrams)
    return kept_words


def assert_equals_brute_force(spark, texts, size):
    rows = list(enumerate(texts))
    result = remove_repeated_passages(
        corpus.make_documents(spark, rows), size
    ).collect()
    assert {
        row.doc_id: corpus.split_words(row.kept_text) for row in result
    } == brute_force_kept_words(rows, size)
    for row in result:
        assert row.n_words - row.n_removed == len(corpus.split_words(row.kept_text))
        assert all(end - start >= size for start, end in row.repeats)


@pytest.mark.parametrize("size", [1, 9])
def test_matches_brute_force_on_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(60)]
    assert_equals_brute_force(spark, texts, size)


def test_matches_brute_force_on_spliced_passages(spark, as_if_large):
    rng = random.Random(0)
    texts = [corpus.random_text(seed, 200) for seed in range(3)] + [
        "la " * 49,
        "la " * 70,
        "la " * 300,
    ]
    for seed in range(100, 180):
        fragments = [corpus.random_text(seed, rng.randint(0, 3))]
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source.split()))
            fragments += source.split()[
                start : start + rng.choice([20, 49, 50, 51, 120])
            ]
        texts.append(" ".join(fragments))
    rng.shuffle(texts)
    assert_equals_brute_force(spark, texts, 50)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = " ".join(corpus.random_text(9004, 60_000).split()[-50:])
    rows = [
        *corpus.edge_case_rows(),
        (9500, f"Head\n\n{passage} tail\tend\n"),
        (None, passage),
    ]
    result = remove_repeated_passages(
        corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    ).collect()
    expected = [
        *corpus.edge_case_rows(),
        (9500, "Head\n\ntail\tend\n"),
        (None, passage),
    ]
    assert Counter((row.doc_id, row.kept_text) for row in result) == Counter(expected)
    assert [row.repeats for row in result if row.n_removed] == [[(1, 51)]]
    assert corpus.preserves_clashing_columns(result)
    assert remove_repeated_passages(corpus.make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = corpus.read_sample_table(data_dir, "documents", "doc_id", "text")
    kept_words = brute_force_kept_words(rows, 50)
    assert sorted(
        map(tuple, queries.repeated_passage_removal(spark, data_dir).collect())
    ) == [
        (
            doc_id,
            len(corpus.split_words(text)),
            len(corpus.split_words(text)) - len(kept_words[doc_id]),
            sha256(" ".join(kept_words[doc_id]).encode()).hexdigest(),
        )
        for doc_id, text in sorted(rows)
    ]
