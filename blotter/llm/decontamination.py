"""Detect benchmark items in documents, including lightly edited copies.

A passage is a sliding window of words with the same length as an item, truncated at the document
boundaries. It matches if the weighted Jaccard similarity of the two shingle sets is at least
`threshold`. Shingles are IDF-weighted across items, so template wording shared by many items
contributes little. The search has no false negatives:

1. Look up every document shingle in an inverted index of the items' shingles.
2. Keep only the spans, of twice the item's length, that contain at least `threshold` of the item's
   weight. A matching passage meets this bound, so its enclosing span does too.
3. Compute the similarity of every passage that starts in the first half of a candidate span.

Words are case-insensitive runs of letters, marks and digits. An item with no text or fewer words
than a shingle matches nothing, and items are deduplicated. Null or empty documents are never
flagged. Documents are not truncated, and each row is evaluated independently even if its id is
null or duplicated. An empty benchmark flags nothing, and empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.llm.frames import (
    digest,
    let,
    row_key,
    isolate_columns,
    checkpoint_and_free_shuffles,
    strided_range,
    text_or_empty,
    split_non_empty,
)
from blotter.operators.skew import lookup_join
from blotter.runtime import Measured, checkpoint_with_metrics, create_empty_df

# A span covers the passages that start at a position in [first, first + n_words).
_SPAN_COLUMNS = ("row_key", "item", "n_words", "first")
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size in words and the minimum similarity for a passage to match an item."""

    shingle_words: int = 3
    threshold: float = 0.5


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array with the best passage per matched item.

    `benchmark` must have `item_id` and `text` columns. Each match holds the `item_id`, the
    passage's zero-based word offsets `start` and `end` (exclusive), and the `similarity`. Ties go
    to the earliest passage.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    keyed = df.withColumn("row_key", row_key())
    matches = _find_matches(keyed.select("row_key", "text"), benchmark, config)
    flagged = lookup_join(keyed, matches, ["row_key"], "left").withColumns(
        {
            "contaminated": F.isnotnull("matches"),
            "matches": F.coalesce("matches", F.array()),
        }
    )
    return restore(flagged, "contaminated", "matches")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that match no `benchmark` item, unchanged."""
    df, restore = isolate_columns(docs, "doc_id", "text")
    return restore(flag_contamination(df, benchmark, config).filter("NOT contaminated"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = checkpoint_with_metrics(
        benchmark.select("item_id", _normalized_words().alias("words"))
        .filter(F.size("words") >= config.shingle_words)
        .distinct()
        .withColumn("item", digest(F.to_json(F.struct("item_id", "words"))))
        .withColumn("n_words", F.size("words"))
    )
    if not items.count:
        item_id_field = (
            f"item_id {items.rows.schema['item_id'].dataType.simpleString()}"
        )
        match = f"struct<{item_id_field}, start int, end int, similarity double>"
        return create_empty_df(
            docs.sparkSession, f"row_key binary, matches array<{match}>"
        )

    shingles = _weighted_shingles(items, config.shingle_words)
    spans = _extract_candidate_spans(
        docs, _find_candidates(docs, shingles.rows, config)
    )
    matching_passages = _score_passages(
        spans, shingles, items.count, config.shingle_words
    ).filter(F.col("similarity") >= config.threshold)
    rank_window = Window.partitionBy("row_key", "item_id").orderBy(
        F.desc("similarity"), "start", "end"
    )
    best = matching_passages.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter("rank = 1")
    match = F.struct("item_id", "start", "end", "similarity")
    return best.groupBy("row_key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )


def _normalized_words() -> Column:
    # Uppercase rather than lowercase, so that "ß" matches "SS".
    return split_non_empty(F.upper(text_or_empty()), _NON_WORD_PATTERN)


def _shingles(words: Column, shingle_words: int) -> Column:
    positions = strided_range(F.size(words) - shingle_words + 1)
    return F.transform(
        positions,
        lambda pos: F.concat_ws(" ", *(words[pos + i] for i in range(shingle_words))),
    )


def _idf_weight(n_items: int, item_frequency: Column) -> Column:
    # Integer weights keep sums independent of summation order.
    return F.ceil(1000 * F.log1p(n_items / item_frequency))


def _weighted_shingles(items: Measured, shingle_words: int) -> Measured:
    """Return each item's distinct shingles with their IDF `weight` and the item total `in_item`."""
    shingle = F.explode(F.array_distinct(_shingles(F.col("words"), shingle_words)))
    item_shingles = items.rows.select(
        "item", "item_id", "n_words", shingle.alias("shingle")
    )
    shared_counts = item_shingles.groupBy("shingle").count().filter("count > 1")
    return checkpoint_with_metrics(
        lookup_join(item_shingles, shared_counts, ["shingle"], "left")
        .withColumn("is_shared", F.isnotnull("count"))
        .withColumn("weight", _idf_weight(items.count, F.coalesce("count", F.lit(1))))
        .withColumn("in_item", F.sum("weight").over(Window.partitionBy("item")))
        .drop("count")
    )


def _index(shingles: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on the shingle hash `key`; `unlisted` is the item's pruned weight.

    Template wording would join a document to every item that shares it. To avoid this fan-out,
    prune each item's most common shingles while their combined weight is too low to match alone.
    """
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    is_indexed = ~F.col("is_shared") | (
        cumulative_weight / F.col("in_item") >= threshold
    )
    return (
        shingles.withColumn("is_listed", is_indexed)
        .withColumn(
            "unlisted", F.sum(F.expr("if(is_listed, 0, weight)")).over(item_window)
        )
        .filter("is_listed")
        .selectExpr(
            "xxhash64(shingle) AS key",
            "item",
            "n_words",
            "weight",
            "in_item",
            "unlisted",
        )
    )


def _find_candidates(
    docs: DataFrame, shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the candidate spans, as `hits`, for each document that may contain an item.

    Pruned shingles are assumed present. This assumption, duplicate shingles and hash collisions
    can only add candidates, never remove them.
    """
    shingle_array = let(
        _normalized_words(), lambda words: _shingles(words, config.shingle_words)
    )
    doc_shingles = (
        with_columns_evaluated_once(docs, {"shingles": shingle_array})
        .select("row_key", F.posexplode("shingles").alias("place", "shingle"))
        .selectExpr("row_key", "place", "xxhash64(shingle) AS key")
    )
    aligned_start = F.expr("place - place % n_words")
    return (
        lookup_join(doc_shingles, _index(shingles, config.threshold), ["key"])
        .withColumn(
            "first", F.explode(F.array(aligned_start - F.col("n_words"), aligned_start))
        )
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.expr("(sum(weight) + max(unlisted)) / max(in_item) AS at_most"))
        .filter(F.col("at_most") >= config.threshold)
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("item", "n_words", "first")).alias("hits"))
    )


def _extract_candidate_spans(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the `words` of each candidate span, clipped to the document boundaries."""
    candidate_docs = with_columns_evaluated_once(
        lookup_join(docs, candidates, ["row_key"]), {"words": _normalized_words()}
    )
    span_words = F.expr(
        "slice(words, greatest(first, 0) + 1, 2 * n_words + least(first, 0))"
    )
    hits = candidate_docs.select("row_key", "words", F.inline("hits"))
    return checkpoint_and_free_shuffles(hits.withColumn("words", span_words).distinct())


def _score_passages(
    spans: DataFrame, shingles: Measured, n_items: int, shingle_words: int
) -> DataFrame:
    """Compute `similarity` for each span's first passage and wherever the shingle set changes.

    A shingle's weight is added when it enters the sliding window, or when an earlier occurrence
    leaves, and is subtracted when it leaves. This keeps the cost linear in the item's length.
    """
    exploded = F.posexplode(_shingles(F.col("words"), shingle_words)).alias(
        "place", "shingle"
    )
    last_end = F.expr("greatest(first, 0) + size(words) AS last_end")
    # Repartition by span before exploding, so the aggregations below need no shuffle.
    span_shingles = spans.repartition(*_SPAN_COLUMNS).select(
        *_SPAN_COLUMNS, last_end, exploded
    )
    weights = shingles.rows.select("shingle", "weight").distinct()
    item_weights = shingles.narrowed(
        lambda df: df.selectExpr("item", "shingle", "weight AS common")
    )
    weighted = lookup_join(span_shingles, weights, ["shingle"], "left")
    with_overlap = lookup_join(
        weighted, item_weights, ["item", "shingle"], "left"
    ).withColumns(
        {
            "place": F.expr("greatest(first, 0) + place"),
            "weight": F.coalesce("weight", _idf_weight(n_items, F.lit(1))),
            "common": F.coalesce("common", F.lit(0)),
        }
    )

    prev_pos = F.lag("place").over(
        Window.partitionBy(*_SPAN_COLUMNS, "shingle").orderBy("place")
    )
    entry_pos = F.greatest(
        "first", F.expr("place - n_words") + shingle_words, prev_pos + 1
    )
    deltas = (
        with_overlap.withColumn("enters", entry_pos)
        .selectExpr("*", "stack(2, enters, 1, place + 1, -1) AS (start, sign)")
        .filter("start < first + n_words")
        .groupBy(*_SPAN_COLUMNS, "last_end", "start")
        .agg(
            F.expr("sum(sign * weight) AS weight"),
            F.expr("sum(sign * common) AS common"),
        )
    )
    window = Window.partitionBy(*_SPAN_COLUMNS).orderBy("start")
    running_totals = deltas.withColumns(
        {
            "in_passage": F.sum("weight").over(window),
            "in_both": F.sum("common").over(window),
        }
    )
    item_totals = shingles.rows.select("item", "item_id", "in_item").distinct()
    return lookup_join(running_totals, item_totals, ["item"], "left").selectExpr(
        "row_key",
        "item_id",
        "greatest(start, 0) AS start",
        "least(start + n_words, last_end) AS end",
        "in_both / (in_item + in_passage - in_both) AS similarity",
    )
