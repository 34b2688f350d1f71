"""Tests for SimHash and decontamination, using brute-force checks and injected benchmark items."""

import math
import random
import re
from collections import Counter

import pytest

from blotter.llm import queries, simhash
from blotter.llm.decontamination import MatchConfig, decontaminate, flag_contamination
from tests.llm import corpus


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_matches(rows, items, config):
    """Return each document's expected matches by scoring every benchmark item at every offset."""

    def get_shingles(words):
        return set(zip(*(words[i:] for i in range(config.shingle_words))))

    def sum_idf_weights(shingles):
        return sum(
            math.ceil(1000 * math.log1p(len(items) / (item_freq[shingle] or 1)))
            for shingle in shingles
        )

    shingled_items = [
        (item_id, len(text.split()), get_shingles(text.split()))
        for item_id, text in items
    ]
    item_freq = Counter(
        shingle for *_, item_shingles in shingled_items for shingle in item_shingles
    )
    matches = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        words = text.split()
        doc_shingles = get_shingles(words)
        for item_id, n_words, item_shingles in (
            item for item in shingled_items if item[2] & doc_shingles
        ):
            candidates = []
            for offset in range(1 - n_words, len(words)):
                start = max(offset, 0)
                end = min(offset + n_words, len(words))
                window_shingles = get_shingles(words[start:end])
                similarity = sum_idf_weights(
                    window_shingles & item_shingles
                ) / sum_idf_weights(window_shingles | item_shingles)
                candidates.append((item_id, start, end, similarity))
            best_match = max(candidates, key=lambda candidate: candidate[3])
            if best_match[3] >= config.threshold:
                matches[doc_id].append(best_match)
    return matches


def test_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(0)
    features = [rng.getrandbits(64) - 2**63 for _ in range(70)]
    window_sizes = [1, 3, 9, 15, 47]
    features_df = spark.createDataFrame([(features,), ([],)], "features array<long>")
    actual = simhash.window_fingerprints(features_df, window_sizes, 3).collect()
    assert {(row.place, row.size): row.fingerprint % 2**64 for row in actual} == {
        (offset, size): sum(
            (
                2
                * sum(
                    feature >> bit & 1 for feature in features[offset : offset + size]
                )
                > size
            )
            << bit
            for bit in range(64)
        )
        for size in window_sizes
        for offset in range(0, 71 - size, 3)
    }


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    bit_masks = {
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)
    }
    schema = "size int, fingerprint long"
    neighbors_df = spark.createDataFrame(
        [(9, mask - 2**63) for mask in bit_masks], schema
    )
    index_df = simhash.build_hamming_index(
        spark.createDataFrame([(9, -(2**63))], schema), radius
    )
    matched_df = simhash.with_block_keys(neighbors_df).join(
        index_df, "key", "left_semi"
    )
    assert matched_df.select("fingerprint").distinct().count() == len(bit_masks)


def test_detects_items_of_any_length_at_any_offset(spark, any_size):
    lengths = [14, 15, 19, 26, 27, 50, 51, 300] + (
        [3, 4, 7] if any_size == "large" else []
    )
    items = [
        (length, corpus.random_text(length, length).replace("s", "ß"))
        for length in lengths
    ]
    injected = {
        10 * length
        + offset: (
            length,
            offset,
            f"{corpus.random_text(1000 + offset, offset)} “{text.upper()}”",
        )
        for length, text in items
        for offset in range(5)
    }
    rows = [
        (doc_id, text.replace(" ", ",\n", 3)) for doc_id, (*_, text) in injected.items()
    ]
    rows += [(-seed, corpus.random_text(2000 + seed, 400)) for seed in range(1, 30)]
    actual = flag_contamination(
        corpus.make_documents(spark, rows), items_table(spark, items)
    ).collect()
    assert {row.doc_id: row.matches for row in actual if row.contaminated} == {
        doc_id: [(length, offset, offset + length, 1.0)]
        for doc_id, (length, offset, _) in injected.items()
    }


def test_detects_edited_items_but_not_shuffled_items(spark):
    rng = random.Random(0)
    items = [(n, corpus.random_text(n, 20 + n % 40)) for n in range(200)]
    rows = []
    for n, text in items:
        padding = corpus.random_text(1000 + n, 30 + n % 7)
        words = text.split()
        rows.append(
            (
                n,
                f"{padding} {corpus.replace_words(text, rng.randrange(len(words)))} {padding}",
            )
        )
        rows.append((-1 - n, f"{padding} {' '.join(rng.sample(words, len(words)))}"))
    flagged_df = flag_contamination(
        corpus.make_documents(spark, rows), items_table(spark, items)
    )
    contaminated_rows = flagged_df.filter("contaminated").collect()
    assert len(contaminated_rows) >= 0.9 * len(items)
    for row in contaminated_rows:
        assert [match.item_id for match in row.matches] == [row.doc_id]
        assert 0.5 <= row.matches[0].similarity < 1


def test_detects_all_edits_and_excerpts_meeting_similarity_threshold(spark):
    # The benchmark items and their corrupted variants are synthetic.
    rng = random.Random(0)
    items = [(n, corpus.random_text(n, 15 + n)) for n in range(60)]
    rows = []
    for n, text in items:
        words = text.split()
        quarter, half = len(words) // 4, len(words) // 2
        variants = [
            corpus.replace_words(text, *rng.sample(range(len(words)), k))
            for k in (1, 2, 3, 5)
        ]
        variants += map(
            " ".join, [words[quarter:], words[:-quarter], words[half:] + words[:half]]
        )
        variants += [
            corpus.replace_words(text, quarter, half, word=word)
            for word in ("", "two words")
        ]
        for variant in variants:
            prefix, suffix = (
                corpus.random_text(seed + n, rng.choice([0, 7, 90]))
                for seed in (1000, 2000)
            )
            rows.append((len(rows), f"{prefix} {variant} {suffix}"))
    expected = {
        doc_id: matches
        for doc_id, matches in brute_force_matches(rows, items, MatchConfig()).items()
        if matches
    }
    flagged_df = flag_contamination(
        corpus.make_documents(spark, rows), items_table(spark, items)
    )
    actual = {
        row.doc_id: row.matches for row in flagged_df.collect() if row.contaminated
    }
    assert len(rows) / 2 < len(expected) < len(rows)
    assert len(actual) == len(expected)
    assert actual == expected


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shingle_words=2, threshold=0.3)]
)
def test_repeated_and_shared_shingle_weights_match_brute_force(spark, matching):
    def make_skewed_text(n_words):
        return " ".join(rng.choices("abcdef", [20, 10, 5, 2, 1, 1], k=n_words))

    rng = random.Random(1)
    items = [(n, make_skewed_text(3 + n)) for n in range(20)]
    rows = [(n, make_skewed_text(n)) for n in range(60)]
    expected = brute_force_matches(rows, items, matching)
    flagged_df = flag_contamination(
        corpus.make_documents(spark, rows), items_table(spark, items), matching
    )
    assert {row.doc_id: row.matches for row in flagged_df.collect()} == expected
    assert any(expected.values())


def test_shared_template_alone_is_not_flagged(spark):
    template = corpus.random_text(500, 30)
    items = [(n, f"{template} {corpus.random_text(n, 8)}") for n in range(50)]
    rows = [(1, f"{template} {corpus.random_text(501, 8)}"), (2, items[7][1])]
    actual = flag_contamination(
        corpus.make_documents(spark, rows), items_table(spark, items)
    ).collect()
    assert {row.doc_id: [match.item_id for match in row.matches] for row in actual} == {
        1: [],
        2: [7],
    }


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(corpus.random_text(9004, 60_000).split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, corpus.random_text(9007, 30)),
        (3, None),
        (4, "a b"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_documents(spark, corpus.edge_case_rows())
    )
    clean_rows = decontaminate(docs_df, items_table(spark, items)).collect()
    dropped_rows = Counter(corpus.edge_case_rows()) - Counter(
        (row.doc_id, row.text) for row in clean_rows
    )
    assert set(dropped_rows) == {
        (9004, corpus.random_text(9004, 60_000)),
        (9006, corpus.random_text(9007, 60)),
    }
    assert len(clean_rows) == len(corpus.edge_case_rows()) - 2
    assert corpus.preserves_clashing_columns(clean_rows)
    assert decontaminate(docs_df, items_table(spark, [])).count() == docs_df.count()
    assert (
        decontaminate(
            corpus.make_documents(spark, []), items_table(spark, items)
        ).count()
        == 0
    )


def test_contamination_report_matches_substring_search(spark, data_dir):
    def read_normalized_texts(table_name, id_column):
        rows = corpus.read_sample_table(data_dir, table_name, id_column, "text")
        return [
            (row_id, " " + " ".join(re.findall(r"[^\W_]+", text.upper())) + " ")
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: sum(item in text for _, item in items) for doc_id, text in texts
    }
    actual = queries.benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id: row.n_items for row in actual} == expected
    assert any(expected.values())
