"""Pre-tokenization: split texts into words, whose boundaries BPE merges never cross."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from blotter.llm.arrays import lengths_to_offsets

# Matches contractions, then runs of letters, digits or symbols with an optional leading space,
# then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits non-null texts into matches of `pattern`, as UTF-8 bytes.

    `SPLIT_PATTERN` depends only on the classes of neighbouring characters, so it is vectorized over
    the whole batch. Any other pattern is matched one text at a time, which is several times slower.
    """
    if pattern != SPLIT_PATTERN:
        return partial(_split_by_pattern, pattern)
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    class_lookup = np.full(len(all_chars), _SIGN, np.int8)
    for char_class, class_pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(class_pattern, all_chars):
            class_lookup[match.start() : match.end()] = char_class
    return partial(_split_by_classes, class_lookup)


def _split_by_pattern(pattern: str, texts: pa.Array) -> pa.ListArray:
    matches = [regex.findall(pattern, text) for text in texts.to_pylist()]
    return pa.array(matches, pa.list_(pa.large_binary()))


def _split_by_classes(class_lookup: np.ndarray, texts: pa.Array) -> pa.ListArray:
    joined = "".join(texts.to_pylist())
    code_points = np.frombuffer(f"{joined}\0".encode("utf-32-le"), np.uint32)
    classes = class_lookup[code_points]
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    continues_text = np.ones(len(code_points), bool)
    continues_text[text_starts] = False

    is_word_start = ~continues_text
    is_word_start[1:] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word. A plain space becomes its prefix.
    leading_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & continues_text[1:]
    )
    is_word_start[leading_spaces] = True
    is_word_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[continues_text[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_word_start[match_starts + 1] = False
        is_word_start[match_starts + 1 + len(suffix)] = True

    encoded = f"{joined}\0".encode()
    byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    word_starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(byte_offsets[word_starts]), pa.py_buffer(encoded)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
    return pa.ListArray.from_arrays(word_starts.searchsorted(text_starts), words)
