"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.llm import queries
from blotter.llm.jaccard import JaccardJoin, drop_near_duplicates
from blotter.runtime import TASK_ROWS_SETTING
from tests.llm import corpus


def shingles(text, size):
    words = corpus.split_words(corpus.ascii_lower(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(" ".join(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(rows, size, percent):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if 100 * min(len(set_a), len(set_b))
        >= percent * max(len(set_a), len(set_b))
        > 0
        and (100 + percent) * len(set_a & set_b) >= percent * (len(set_a) + len(set_b))
    ]


def brute_force_clusters(rows, size, percent):
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in brute_force_similar_pairs(rows, size, percent):
        if cluster_ids[a] != cluster_ids[b]:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if old == high else old
                for doc_id, old in cluster_ids.items()
            }
    return sorted(
        (doc_id, len(shingles(text, size)), cluster_ids[doc_id])
        for doc_id, text in rows
    )


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, many variants of one text, and small-vocabulary texts."""
    rng = random.Random(1)
    texts = [corpus.random_text(seed, rng.randint(40, 120)) for seed in range(12)]
    for _ in range(120):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices("xyz", k=rng.randint(0, 2))
        texts.append(" ".join(words))
    base_text = corpus.random_text(99, 100)
    texts += [
        corpus.replace_words(base_text, *rng.sample(range(100), n % 4), word=f"w{n}")
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(1, 14))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_tiles(spark, as_if_large):
    spark.conf.set(TASK_ROWS_SETTING, "1500")


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 50)])
def test_pairs_and_clusters_match_brute_force(spark, small_tiles, size, percent):
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(corpus.make_documents(spark, rows), size, percent / 100)
    assert sorted(map(tuple, join.classes().collect())) == brute_force_clusters(
        rows, size, percent
    )

    node_by_doc = {row.doc_id: bytes(row.node) for row in join.membership.collect()}
    edges = {
        frozenset((node_by_doc[a], node_by_doc[b]))
        for a, b in brute_force_similar_pairs(rows, size, percent)
    }
    result = Counter(
        frozenset((bytes(row.a), bytes(row.b))) for row in join.pairs().collect()
    )
    assert result == Counter(edge for edge in edges if len(edge) == 2)


def test_threshold_is_inclusive_and_empty_texts_are_not_clustered(spark):
    words = corpus.random_text(1, 23).split()
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[:20]).upper()),
        (4, " ".join(words[4:])),
    ]
    rows += [
        (6, ""),
        (7, ""),
        (8, None),
        (9, "É b"),
        (10, "é b"),
        (11, " É\tB "),
        (None, "é b"),
    ]
    result = (
        JaccardJoin(corpus.make_documents(spark, rows), 4, 0.85).classes().collect()
    )
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in result} == {
        **{5: (20, 3), 3: (17, 3), 4: (16, 4), 6: (0, 6), 7: (0, 7), 8: (0, 8)},
        **{9: (1, 9), 10: (1, 10), 11: (1, 9), None: (1, 10)},
    }


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_copy = corpus.replace_words(corpus.random_text(9004, 60_000), 59_000)
    rows = [
        *corpus.edge_case_rows(),
        (9500, long_copy),
        (None, corpus.random_text(9006, 60)),
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        set(corpus.edge_case_rows())
    )
    assert corpus.preserves_clashing_columns(deduplicated)


def test_empty_input_has_no_clusters(spark):
    assert JaccardJoin(corpus.make_documents(spark, [])).classes().collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = corpus.read_sample_table(data_dir, "documents", "doc_id", "text")
    result = queries.near_duplicate_classes(spark, data_dir).collect()
    assert sorted(map(tuple, result)) == brute_force_clusters(rows, 4, 85)
