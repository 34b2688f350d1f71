"""Vectorised byte-level BPE that applies merges to many documents at once.

Each task pre-tokenizes its texts into words and concatenates the distinct words as single-byte
tokens. An inverted index maps each mergeable pair of adjacent tokens to its positions. Merges are
applied in rank order, each to all its positions in one step, and only pairs adjacent to a merged
position are reindexed. Documents are then encoded by looking up each word's token ids. No shuffle
is needed, and the ids match tiktoken's for the same ranks and pattern.
"""

import base64
import heapq
import json
import os
from collections.abc import Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
)
from blotter.llm.frames import let, isolate_columns, text_or_empty
from blotter.llm.pretokenize import SPLIT_PATTERN, make_splitter

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# A task runs a merge pass once its buffered word indices or word dictionaries, respectively,
# reach these sizes in bytes.
_MERGE_BATCH_BYTES = 32 << 20
_MERGE_BATCH_WORD_BYTES = 12 << 20
_PAIR_BATCH_SIZE = 1 << 20
_NONE = -1


class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.split = make_splitter(pattern)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = [
            tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)
        ]
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs = pd.Index([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NONE], np.int32)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local `.tiktoken` file, defaulting to `DEFAULT_RANKS` in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full `text` into a `token_ids` column, treating special tokens as plain text.

    Null or empty text produces no tokens. Rows are encoded independently, including duplicates,
    and an empty input returns an empty DataFrame.
    """
    df, restore = isolate_columns(docs_df, "text")
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(vocabulary)
    )

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, cloudpickle.loads(vocab_broadcast.value))

    return restore(df.withColumn("token_ids", token_ids(text_or_empty())), "token_ids")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    df, restore = isolate_columns(encoded_df, "token_ids")
    base64_tokens = [
        token and base64.b64encode(token).decode() for token in vocabulary.tokens
    ]
    # Spark strings can hold arbitrary bytes, so tokens that end mid-character concatenate safely.
    tokens = F.from_json(F.lit(json.dumps(base64_tokens)), "array<binary>").cast(
        "array<string>"
    )

    def concat_tokens(row_tokens: Column) -> Column:
        # Tokens are never empty, so `array_contains` returns null if and only if a token is null.
        has_no_nulls = F.array_contains(row_tokens, "").isNotNull()
        return F.when(has_no_nulls, F.concat_ws("", row_tokens).cast("binary"))

    decoded = let(
        F.transform("token_ids", lambda token_id: F.get(tokens, token_id)),
        concat_tokens,
    )
    return restore(df.withColumn("decoded", decoded), "decoded")


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Encode batches, yielding slices from one merge pass while buffering input for the next.

    Interleaving lets Spark process the output concurrently and keeps either side from saturating
    the connection.
    """
    pending, results = [], iter(())
    for texts in (
        batch[row_slice] for batch in batches for row_slice in iter_text_slices(batch)
    ):
        words = vocabulary.split(texts)
        pending.append((words.offsets, words.values.dictionary_encode()))
        yield from islice(results, 1)
        index_bytes = sum(
            offsets.nbytes + encoded.indices.nbytes for offsets, encoded in pending
        )
        dictionary_bytes = sum(encoded.dictionary.nbytes for _, encoded in pending)
        if (
            index_bytes >= _MERGE_BATCH_BYTES
            or dictionary_bytes >= _MERGE_BATCH_WORD_BYTES
        ):
            yield from results
            pending, results = [], _encode_slices(pending, vocabulary)
    yield from results
    if pending:
        yield from _encode_slices(pending, vocabulary)


def _encode_slices(
    slices: list[tuple[pa.Array, pa.DictionaryArray]], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Return token ids for each slice, given as (text offsets, dictionary-encoded words)."""
    distinct = pa.concat_arrays(
        [words.dictionary for _, words in slices]
    ).dictionary_encode()
    word_token_ids = _BpeMerger(distinct.dictionary, vocabulary).run()

    def lookup_ids(
        dict_offset: int, text_slice: tuple[pa.Array, pa.DictionaryArray]
    ) -> pa.Array:
        text_offsets, words = text_slice
        ids = word_token_ids.take(distinct.indices[dict_offset:].take(words.indices))
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    return map(
        lookup_ids,
        lengths_to_offsets([len(words.dictionary) for _, words in slices]),
        slices,
    )


class _BpeMerger:
    """Apply BPE merges to a doubly linked token list with a sentinel before and after each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # A word in the vocabulary maps directly to its token, even if no merges would produce it.
        tokens = pa.array(vocabulary.tokens, words.type)
        whole_word_ids = pc.index_in(words, tokens).fill_null(_NONE).to_numpy()
        lengths = np.where(whole_word_ids == _NONE, pc.binary_length(words), 1)
        self._starts = lengths_to_offsets(lengths + 1) + 1
        oov_indices = np.flatnonzero(whole_word_ids == _NONE)
        oov_bytes = np.frombuffer(
            b"".join(words.take(oov_indices).to_numpy(False)), np.uint8
        )
        positions = concat_ranges(self._starts[oov_indices], lengths[oov_indices])

        self._tokens = np.full(self._starts[-1], _NONE, np.int32)
        self._tokens[self._starts[:-1]] = whole_word_ids
        self._tokens[positions] = vocabulary.byte_ids[oov_bytes]
        self._word_at = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
        self._next = np.arange(len(self._tokens), dtype=np.int32) + 1
        self._previous = self._next - 2
        self._merge_at = np.full(len(self._tokens), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(positions), _PAIR_BATCH_SIZE):
            self._post(positions[start : start + _PAIR_BATCH_SIZE])

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._merge_at[positions] == rank])
            if len(positions):
                self._merge(
                    rank, self._ready(rank, positions[find_run_starts(positions)])
                )
        is_token = self._tokens != _NONE
        return to_list_array(
            self._tokens[is_token], np.diff(lengths_to_offsets(is_token)[self._starts])
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Stale entries are skipped when dequeued."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._merge_at[positions] = ranks
        postings = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        positions = postings.astype(np.int32)
        ranks = postings >> 32
        starts = find_run_starts(ranks)
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:end])

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the sorted `positions` that can merge in one step with left-to-right semantics."""
        word_indices = self._word_at[positions]
        non_final_positions = positions[:-1][word_indices[:-1] == word_indices[1:]]
        if not len(non_final_positions):
            return positions
        merged_ids = np.full(len(non_final_positions), rank)
        left = self._tokens[self._previous[non_final_positions]]
        right = self._tokens[self._next[self._next[non_final_positions]]]
        new_ranks = self._vocabulary.merged(
            np.r_[left, merged_ids, rank], np.r_[merged_ids, right, rank]
        )
        if ((new_ranks != _NONE) & (new_ranks < rank)).any():
            # A merge creates a lower-rank pair, which takes priority over the word's other merges.
            leftmost = find_run_starts(word_indices)
            self._post(np.delete(positions, leftmost))
            return positions[leftmost]
        # Pairs overlap in a run such as "aaaa", so merge every other pair.
        run_starts = np.flatnonzero(
            np.r_[True, self._next[positions[:-1]] != positions[1:]]
        )
        return positions[
            concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._merge_at[right_positions] = _NONE
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._post(np.concatenate([self._previous[positions], positions]))
