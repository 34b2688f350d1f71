"""Two disjoint feature views of a document: content and metadata.

Each view is a list of active feature indices. Numeric values are encoded as one binary feature
per threshold exceeded, so a linear model can learn any step function over those thresholds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    WordBatch,
    to_list_array,
    find_run_starts,
    split_words,
    iter_text_slices,
    rolling_hashes,
)
from blotter.llm.frames import let, checkpoint_and_free_shuffles, text_or_empty

METADATA_COLUMNS = ("source", "lang", "n_chars")
N_METADATA_FEATURES = 1 << 13

_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)
_SIZE_THRESHOLDS = tuple(1 << power for power in range(1, 20))
# Word classes whose relative frequency is measured: markup, all caps, numbers, etc.
_WORD_CLASS_PATTERNS = (
    r"[#*$%&|<>{}=]",
    r"!",
    r"^\PL*\p{Lu}{2}\P{Ll}*$",
    r"^\PL+$",
    r"\d",
    r"^.{6}",
)
_N_RATIOS = len(_WORD_CLASS_PATTERNS) + 2
_TERM_FEATURE_OFFSET = 1 + _N_RATIOS * len(_RATIO_THRESHOLDS)
_STEM_LENGTHS = (4, 5, 7)
_PHRASE_WORDS = 4
_MIN_MARGIN = 3


def count_content_features(lexicon: Sequence[str]) -> int:
    """Return the number of features in the content view."""
    return _TERM_FEATURE_OFFSET + len(lexicon)


def content_view(lexicon: Sequence[str]) -> Column:
    """Build features from `text`: word class ratios, repetition ratios and `lexicon` matches."""

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        lexicon_array = pa.array(lexicon, pa.string())
        return pa.concat_arrays(
            [
                _extract_content_features(texts[chunk], lexicon_array)
                for chunk in iter_text_slices(texts)
            ]
        )

    return extract_features(text_or_empty())


def metadata_view() -> Column:
    """Build hashed features from source, language, `n_chars` and line layout, without word features."""

    def build_features(lines: Column) -> Column:
        n_lines = F.size(lines)
        lengths = F.transform(lines, lambda line: F.length(line))
        numeric_features = {
            "size": (F.col("n_chars"), _SIZE_THRESHOLDS),
            "lines": (n_lines, _SIZE_THRESHOLDS),
            "line length": (F.col("n_chars") / n_lines, _SIZE_THRESHOLDS),
            "longest line": (F.array_max(lengths), _SIZE_THRESHOLDS),
            "repeated lines": (
                1 - F.size(F.array_distinct(lines)) / n_lines,
                _RATIO_THRESHOLDS,
            ),
        }
        base_hashes = F.array(
            F.lit(0), *(F.hash(F.lit(name), name) for name in ("source", "lang"))
        )
        hashes = F.concat(
            base_hashes,
            *(
                _threshold_features(name, *spec)
                for name, spec in numeric_features.items()
            ),
        )
        return F.transform(
            hashes, lambda value: F.pmod(value, F.lit(N_METADATA_FEATURES))
        )

    return let(F.split(text_or_empty(), "\n"), build_features)


def select_discriminative_terms(
    labelled_docs: DataFrame, n_faults: int, max_terms: int
) -> list[str]:
    """Select up to `max_terms` words and stems that predict each flag in the `faults` array.

    Terms are ranked by margin: document frequency with the fault minus three times document
    frequency without it.
    """

    @F.arrow_udf("array<string>")
    def extract_term_lists(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_term_lists(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    margins = {
        f"margin_{n}": F.expr(f"4 * int(faults[{n}]) - 3") for n in range(n_faults)
    }
    candidate_terms = checkpoint_and_free_shuffles(
        labelled_docs.withColumns(margins)
        .select(*margins, F.explode(extract_term_lists(text_or_empty())).alias("term"))
        .groupBy("term")
        .agg(*(F.sum(margin).alias(margin) for margin in margins))
        .filter(F.array_max(F.array(*margins)) >= _MIN_MARGIN)
    )
    lexicon: set[str] = set()
    for margin in margins:
        ranked_terms = candidate_terms.filter(F.col(margin) >= _MIN_MARGIN).orderBy(
            F.desc(margin), "term"
        )
        lexicon.update(row.term for row in ranked_terms.take(max_terms))
    return sorted(lexicon)


def _threshold_features(
    name: str, value: Column, thresholds: Sequence[float]
) -> Column:
    exceeded = F.filter(
        F.expr(f"array{thresholds}"), lambda threshold: value > threshold.cast("double")
    )
    return F.transform(exceeded, lambda threshold: F.hash(F.lit(name), threshold))


def _extract_content_features(texts: pa.Array, lexicon: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    exceeded = _shares(words)[:, :, None] > np.array(_RATIO_THRESHOLDS)
    with_bias = np.column_stack(
        [np.ones(len(texts), bool), exceeded.reshape(len(texts), -1)]
    )
    pairs = [np.nonzero(with_bias)]
    for terms in _extract_terms(words.distinct):
        features = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()[words.codes]
        pairs.append(
            (
                words.owners[features >= 0],
                features[features >= 0] + _TERM_FEATURE_OFFSET,
            )
        )
    return to_list_array(*_distinct_per_text(pairs, len(texts)))


def _term_lists(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    terms = pa.concat_arrays(_extract_terms(words.distinct)).dictionary_encode()
    codes_by_form = (
        terms.indices.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    )
    pairs = [
        (words.owners[codes >= 0], codes[codes >= 0])
        for codes in codes_by_form[:, words.codes]
    ]
    codes, counts = _distinct_per_text(pairs, len(texts))
    return to_list_array(terms.dictionary.take(codes), counts)


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return lowercased words stripped of surrounding non-letters, followed by their prefix stems.

    A stem is null unless the word is longer than the stem length.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|\PL+$", "")
    lengths = pc.utf8_length(normalized)
    stems = [
        pc.if_else(
            pc.greater(lengths, size),
            pc.utf8_slice_codeunits(normalized, 0, size),
            None,
        )
        for size in _STEM_LENGTHS
    ]
    return [normalized, *stems]


def _distinct_per_text(
    pairs: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each text, returning the flattened values and per-text counts."""
    packed = np.sort(
        np.concatenate([text_indices << 32 | values for text_indices, values in pairs])
    )
    packed = packed[find_run_starts(packed)]
    return packed.astype(np.int32), np.bincount(packed >> 32, minlength=n_texts)


def _shares(words: WordBatch) -> np.ndarray:
    """Return per-text ratios for each word class, adjacent duplicate words and repeated n-grams."""
    class_masks = (
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in _WORD_CLASS_PATTERNS
    )
    matches = [words.owners[np.asarray(mask)[words.codes]] for mask in class_masks]

    packed = (words.owners << 32 | words.codes).astype(np.uint64)
    matches.append(words.owners[1:][packed[1:] == packed[:-1]])
    ngrams = rolling_hashes(packed, _PHRASE_WORDS)
    ngrams = np.sort(
        words.owners[: len(ngrams)] << 40 | ngrams.view(np.int64) & (1 << 40) - 1
    )
    matches.append(ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 40)

    counts = [
        np.bincount(text_indices, minlength=len(words.counts))
        for text_indices in matches
    ]
    return np.column_stack(counts) / np.maximum(words.counts, 1)[:, None]
