"""Vectorised word splitting and hashing for the batch of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
# The multipliers of SplitMix64.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class WordBatch(NamedTuple):
    """The words of several texts, end to end. Each is a code into the `distinct` words."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every process."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(spellings, categorize=False)[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    counts = np.bincount(owners, minlength=len(texts))
    return WordBatch(words.dictionary, words.indices.to_numpy(), owners, counts)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive hashes, made from those of its two halves."""
    if size == 1:
        return hashes
    shift = size // 2
    halves = rolling_hashes(hashes, size - shift)
    mixed = halves[:-shift] * _HASH_MULTIPLIER + halves[shift:]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(27))


def rolling_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every run of `size` consecutive values."""
    if size == 1:
        return values
    shift = size // 2
    halves = rolling_min(values, size - shift)
    return np.minimum(halves[:-shift], halves[shift:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any of the equally long `columns` takes a new value."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(is_new)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column end to end, and the length of each list. Null is empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths, np.int64)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch so that the working arrays of each part stay small. No text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    cuts = find_run_starts(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by `text_slices` of their `text`."""
    for batch in batches:
        yield from (batch[part] for part in iter_text_slices(batch["text"]))
