"""Tests that BPE encoding matches tiktoken and round-trips through decoding."""

import random
from hashlib import sha256
from itertools import product

import pytest
import tiktoken

from blotter.llm import bpe, queries
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_encodes_and_decodes(docs_df, vocabulary):
    encode = tiktoken_encoder(vocabulary)
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
    return rows


def test_encoding_matches_tiktoken_on_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    alphabet = "aetrlvm ''' hsd\n\r\t\x0b\x1c\x1f\x85\xa0 　​1²٣é́ß中\U0001f600-=."
    texts = [
        "a" * 50_001,
        "the" * 500,
        "=" * 999,
        " " * 300 + "x",
        "<|endoftext|>",
        "I'LL we'll",
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(2000)]
    docs_df = corpus.make_documents(
        spark, [*enumerate(texts), *corpus.edge_case_rows()]
    )
    rows = assert_encodes_and_decodes(corpus.with_clashing_columns(docs_df), vocabulary)
    assert corpus.preserves_clashing_columns(rows)


@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_tiktoken_with_random_merge_ranks(spark, seed):
    rng = random.Random(seed)
    merges = [
        bytes(chars) for size in range(2, 6) for chars in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merges, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    vocabulary = bpe.Vocabulary(ranks, r"\S+|\s" if seed else bpe.SPLIT_PATTERN)
    texts = ["".join(rng.choices("aaabb ", k=80)) for _ in range(300)]
    assert_encodes_and_decodes(
        corpus.make_documents(spark, enumerate(texts)), vocabulary
    )


def test_encodes_many_distinct_words_in_one_partition(spark, vocabulary):
    texts = [
        " ".join(map(str, range(n * 10**9, n * 10**9 + 9000))) for n in range(1, 95)
    ]
    assert_encodes_and_decodes(
        corpus.make_documents(spark, enumerate(texts)).coalesce(1), vocabulary
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, vocabulary, rows):
    assert_encodes_and_decodes(corpus.make_documents(spark, rows), vocabulary)


def test_round_trip_report_hashes_match_tiktoken(spark, data_dir, vocabulary):
    encode = tiktoken_encoder(vocabulary)
    texts = dict(corpus.read_sample_table(data_dir, "documents", "doc_id", "text"))
    for row in queries.token_round_trip(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        assert row.n_tokens == len(encode(text))
        assert (
            row.ids_sha256
            == sha256(" ".join(map(str, encode(text))).encode()).hexdigest()
        )
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()
    assert not texts
