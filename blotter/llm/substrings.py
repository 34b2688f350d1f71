"""Cross-document substring deduplication using seed-and-extend matching.

1. *Winnowing* selects the word n-gram with the minimum hash in every window of `min_words` words
   as its anchor (Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor,
   so a join on anchors finds every duplicate while shuffling about one row per 18 words.
2. A *seed* is an occurrence of an anchor shared by multiple documents. It includes the left and
   right context covered by the windows that selected it.
3. Each seed is joined only to the anchor's earliest seed, avoiding an all-pairs join, and the
   match is extended word by word in both directions.
4. A window not covered by this match may still occur in another earlier document, where it is
   also uncovered. These seeds are expanded to their full windows and joined again.
5. Matches of at least `min_words` words are merged into maximal spans and removed.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
    split_words,
    rolling_hashes,
    rolling_min,
)
from blotter.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    isolate_columns,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from blotter.llm.spans import gaps_between, merge_spans
from blotter.operators.skew import salted_join
from blotter.runtime import union_all

MIN_WORDS = 50

_SEED_SCHEMA = "row_key binary, doc_id long, anchor long, before string, after string, places array<int>"
_SEED_TYPES = (
    pa.binary(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.list_(pa.int32()),
)


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index (`owner`), hash and word offset (`place`).

    `start` and `end` give the word range covered by the windows that selected the anchor.
    """

    owner: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every run of `min_words` words that occurs in a document with a smaller integer ID.

    Adds `n_words`, `repeats` (maximal spans of zero-based word offsets, with `start` and exclusive
    `end`), `n_removed`, and `kept_text`, which preserves the whitespace after each retained word.
    Full input texts are split on ASCII whitespace and words are compared without normalization.

    Repeats within a single document are retained. Null or empty texts have no words and are
    returned unchanged. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. Empty input produces empty output.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    spans = checkpoint_and_free_shuffles(
        merge_spans(_find_repeated_spans(df, min_words))
    )
    repeats = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        repeats, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    spaced_words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}(?:{WHITESPACE_PATTERN})?"), 0
    )
    kept_text = F.array_join(gaps_between(spaced_words, F.col("spans")), "")
    deduplicated = (
        df.withColumn("row_key", row_key())
        .join(spans, "row_key", "left")
        .withColumns(
            {
                "n_words": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast(
                    "long"
                ),
                "repeats": repeats,
                "n_removed": n_removed,
                "kept_text": F.when(F.isnull("spans"), F.col("text")).otherwise(
                    kept_text
                ),
            }
        )
    )
    return restore(deduplicated, "n_words", "repeats", "n_removed", "kept_text")


def _find_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return spans (`row_key`, `start`, `end`) that together cover all duplicate windows."""
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    anchor_words = max(1, min_words // 3)
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    extended = checkpoint_and_free_shuffles(
        _extend_seeds(
            _build_seeds(texts, anchor_words, min_words), min_words - anchor_words
        )
    )

    seed_matches = extended.filter(
        f"is_later AND left + right >= {min_words - anchor_words}"
    )
    windows = extended.select(
        "row_key", "doc_id", "anchor", "places", F.inline("uncovered")
    )
    shared_windows = (
        windows.groupBy("anchor", "window")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    window_matches = salted_join(
        windows, shared_windows, ["anchor", "window"], "left"
    ).filter("doc_id > first_id")
    matches = (
        df.select("row_key", "left", "right", F.explode("places").alias("place"))
        for df in (seed_matches, window_matches)
    )
    return union_all(matches).selectExpr(
        "row_key", "place - left AS start", f"place + {anchor_words} + right AS end"
    )


def _build_seeds(texts: DataFrame, anchor_words: int, min_words: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchors = _winnow(batch["text"], anchor_words, min_words)
            pairs = pa.table(
                {
                    "doc_id": batch["doc_id"].take(anchors.owner),
                    "anchor": anchors.anchor,
                }
            )
            distinct = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _extract_seed_contexts(batch, anchor_words, min_words)

    doc_anchors = checkpoint_and_free_shuffles(
        texts.mapInArrow(extract_anchors, "doc_id long, anchor long")
    )
    anchor_flags = doc_anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_anchors = salted_join(
        doc_anchors, anchor_flags.filter("is_shared"), ["anchor"], "left_semi"
    )
    anchors_by_doc = shared_anchors.groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")
    )
    candidate_docs = texts.join(anchors_by_doc, "doc_id").withColumn(
        "row_key", row_key()
    )
    return checkpoint_and_free_shuffles(
        candidate_docs.mapInArrow(extract_seeds, _SEED_SCHEMA)
    )


def _winnow(texts: pa.Array, anchor_words: int, min_words: int) -> _Anchors:
    words = split_words(texts)
    hashes = rolling_hashes(words.hashes(), anchor_words).view(np.int64)
    # Pack the position into the low 32 bits so the rolling minimum also gives the argmin.
    packed = hashes >> 32 << 32 | np.arange(len(hashes))
    min_positions = rolling_min(packed, min_words - anchor_words + 1) & 0xFFFFFFFF
    window_starts = np.flatnonzero(
        words.owners[: len(min_positions)] == words.owners[min_words - 1 :]
    )

    run_starts = find_run_starts(min_positions[window_starts])
    start = window_starts[run_starts]
    n_windows = np.diff(run_starts, append=len(window_starts))
    position = min_positions[start]
    text_index = words.owners[start]
    text_offset = lengths_to_offsets(words.counts)[text_index]
    end = start + n_windows + min_words - 1
    return _Anchors(
        text_index,
        hashes[position],
        position - text_offset,
        start - text_offset,
        end - text_offset,
    )


def _extract_seed_contexts(
    batch: pa.RecordBatch, anchor_words: int, min_words: int
) -> pa.RecordBatch:
    """Extract seeds for `anchors`: one row per distinct seed in a text, with all its positions."""
    anchors = _winnow(batch["text"], anchor_words, min_words)
    is_shared = np.isin(anchors.anchor, flatten_lists(batch["anchors"])[0])
    tokens = [text.encode().split() for text in batch["text"].to_pylist()]
    row_ids = list(zip(batch["row_key"].to_pylist(), batch["doc_id"].to_pylist()))
    seeds = defaultdict(list)
    for text_index, anchor, position, start, end in zip(
        *(values[is_shared].tolist() for values in anchors)
    ):
        before = b" ".join(tokens[text_index][start:position])
        after = b" ".join(tokens[text_index][position + anchor_words : end])
        seeds[*row_ids[text_index], anchor, before, after].append(position)
    columns = [*(zip(*seeds) if seeds else [()] * 5), seeds.values()]
    names = [field.split()[0] for field in _SEED_SCHEMA.split(", ")]
    return pa.record_batch(list(map(pa.array, columns, _SEED_TYPES)), names=names)


def _extend_seeds(seeds: DataFrame, context_words: int) -> DataFrame:
    """Extend each seed's match with its anchor's earliest seed and list the `uncovered` windows.

    A window has `context_words` words besides its anchor: `left` before it and `right` after it.
    """
    earliest = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "before", "after")).alias("earliest")
    )
    paired = salted_join(seeds, earliest, ["anchor"], "left").withColumns(
        {
            "words_before": _split_context("before"),
            "words_after": _split_context("after"),
        }
    )
    before = F.col("words_before")
    after = F.col("words_after")
    left = F.when(F.expr("before = earliest.before"), F.size(before)).otherwise(
        _common_prefix_length(
            F.reverse(before), F.reverse(_split_context("earliest.before"))
        )
    )
    right = F.when(F.expr("after = earliest.after"), F.size(after)).otherwise(
        _common_prefix_length(after, _split_context("earliest.after"))
    )

    def fingerprint_window(n_left: Column) -> Column:
        n_right = context_words - n_left
        words = F.slice(before, F.size(before) - n_left + 1, n_left), F.slice(
            after, 1, n_right
        )
        fingerprint = F.xxhash64(n_left, *words)
        return F.struct(
            n_left.alias("left"), n_right.alias("right"), fingerprint.alias("window")
        )

    uncovered = F.filter(
        F.sequence(context_words - F.size(after), F.size(before)),
        lambda n_left: (n_left > F.col("left"))
        | (context_words - n_left > F.col("right")),
    )
    return paired.withColumns({"left": left, "right": right}).select(
        "row_key",
        "doc_id",
        "anchor",
        "places",
        "left",
        "right",
        F.expr("doc_id > earliest.doc_id AS is_later"),
        F.transform(uncovered, fingerprint_window).alias("uncovered"),
    )


def _split_context(column_name: str) -> Column:
    return F.array_remove(F.split(column_name, " "), "")


def _common_prefix_length(words: Column, other_words: Column) -> Column:
    matches = F.zip_with(words, other_words, lambda word, other: word.eqNullSafe(other))
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1
