"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

Shingles are ordered rarest first. Two similar sets must share a shingle in their *prefixes*, the
first few shingles of each, early enough for the remainder to reach the required overlap. Texts
with the same prefix and size pass or fail this filter together, so they are collapsed into a
*group*. Group pairs are filtered, and only those that pass are expanded and verified member by
member (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Candidate pairs are never materialized as rows. Each group is assigned a *hub*, the most typical
text it shares a prefix shingle with, and groups with the same hub form a *family*. Spark finds
each group's candidate families and partitions the comparisons into *tiles* of bounded size, where
pairs are filtered and verified. When only connected components are needed, members are first
verified against their hub. Those that match are already in one component and are not compared
with each other, so a large cluster of near-duplicates takes linear time.

Texts are lowercased (A to Z only) and split on ASCII whitespace. A text with fewer words than a
shingle produces one shingle of all its words. A text that is null or has no words produces no
shingles and matches nothing, not even its duplicates. Texts are never truncated, and empty input
produces empty output.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from blotter.llm.frames import (
    digest,
    row_key,
    isolate_columns,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from blotter.llm.shingle_sets import build_ordered_shingle_sets
from blotter.operators.components import connected_components
from blotter.operators.skew import lookup_join, salted_join
from blotter.runtime import (
    checkpoint_with_metrics,
    get_shuffle_partitions,
    get_task_row_limit,
    union_all,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# The task row limit caps the shingles on each side of a tile. Each text counts as at least this
# many shingles, which also bounds the number of pairs per tile.
_MIN_TASK_LOAD = 200
_MIN_CELL_SIZE = 48
_EDGE_SCHEMA = "a binary, b binary, similarity double"


class JaccardJoin:
    """Self-join of `docs` on a Jaccard similarity of at least `threshold`.

    Identical texts share one `node`. `membership` holds the `doc_id` and `node` of every input row.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        checkpoint = checkpoint_with_metrics(
            docs.select(
                "doc_id",
                digest(text_or_empty()).alias("node"),
                row_key().alias("row_key"),
                F.octet_length(text_or_empty()).alias("bytes"),
            ),
            text_bytes=F.expr("coalesce(sum(bytes), 0)"),
        )
        self._rows = checkpoint.rows
        text_bytes = checkpoint.metrics["text_bytes"]
        self._sets = checkpoint_and_free_shuffles(
            build_ordered_shingle_sets(docs, text_bytes, shingle_words, self._threshold)
        )
        self._records = _with_prefix(
            self._sets.where("size(shared) > 0"), self._threshold
        )
        self._postings = checkpoint_and_free_shuffles(
            _postings(self._records, self._threshold)
        )
        self._members = checkpoint_and_free_shuffles(self._with_hubs())
        self.membership = self._rows.select("doc_id", "node")

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts once: nodes `a` and `b`, and `similarity`."""
        members = self._members.withColumns(
            {"family": F.xxhash64("hub"), "linked": F.lit(False)}
        )
        return self._verify(self._routes(members), spanning=False)

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the minimum id in the row's connected component. Duplicate rows are
        preserved. A row with a null id is matched like any other, and its `component_id` is null
        only if every id in its component is null.
        """
        return self._classified().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Return the `row_key` of the first row per component, ordered by id with nulls last."""
        return self._classified().where("row_key = first.row_key").select("row_key")

    def _classified(self) -> DataFrame:
        components = connected_components(self._spanning_links())
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        first_per_node = self._rows.groupBy("node").agg(F.min(sort_key).alias("first"))
        with_size = first_per_node.join(self._sets.select("node", "size"), "node")
        nodes = checkpoint_and_free_shuffles(with_size.join(components, "node", "left"))
        first_per_component = nodes.groupBy("component").agg(
            F.min("first").alias("first_linked")
        )
        labeled_nodes = lookup_join(
            nodes, first_per_component, ["component"], "left"
        ).selectExpr("node", "size", "coalesce(first_linked, first) AS first")
        return salted_join(self._rows, labeled_nodes, ["node"], "left").withColumn(
            "first", F.when(F.col("size") > 0, F.col("first")).otherwise(sort_key)
        )

    def _with_hubs(self) -> DataFrame:
        best_per_shingle = self._postings.groupBy("shingle").agg(
            F.max("best").alias("offer")
        )
        hub_candidates = salted_join(
            self._postings, best_per_shingle, ["shingle"], "left"
        )
        hubs = hub_candidates.groupBy("group").agg(F.max("offer")["node"].alias("hub"))
        load = F.greatest(F.size("shared"), F.lit(_MIN_TASK_LOAD)).alias("load")
        return lookup_join(
            self._records.select("node", "group", load), hubs, ["group"], "left"
        )

    def _spanning_links(self) -> DataFrame:
        """Return a subset of edges with the same connected components as the full graph."""
        spokes = self._members.where("node <> hub")
        hub_key, spoke_key = (
            F.struct("hub", F.lit(side).alias("side")) for side in (0, 1)
        )
        hub_routes = union_all(
            [
                spokes.select(
                    "node", "load", spoke_key.alias("family"), hub_key.alias("other")
                ),
                spokes.select(
                    F.col("hub").alias("node"),
                    F.lit(1).alias("load"),
                    hub_key.alias("family"),
                    spoke_key.alias("other"),
                ).distinct(),
            ]
        )
        hub_edges = checkpoint_and_free_shuffles(
            self._verify(hub_routes, spanning=True)
        )

        hub_matches = hub_edges.selectExpr("b AS node", "true AS linked")
        members = lookup_join(self._members, hub_matches, ["node"], "left").fillna(
            {"linked": False}
        )
        members = checkpoint_and_free_shuffles(
            members.withColumn("family", F.xxhash64("hub", "linked"))
        )
        return union_all(
            [hub_edges, self._verify(self._routes(members), spanning=True)]
        )

    def _routes(self, members: DataFrame) -> DataFrame:
        """Return one row per member and candidate family, `other`, that its group may match."""
        group_families = members.select("group", "family", "linked").distinct()
        postings = lookup_join(
            self._postings.drop("best"), group_families, ["group"], "left"
        )
        family_bounds = postings.groupBy("shingle", F.col("family").alias("other")).agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
        candidate_families = (
            salted_join(postings, family_bounds, ["shingle"], "left")
            .where(
                "least_size <= reach AND size <= most_reach AND NOT (linked AND family = other)"
            )
            .select("group", "family", "other")
            .distinct()
        )
        routed = lookup_join(members, candidate_families, ["group", "family"], "left")
        return routed.where("other IS NOT NULL").select(
            "node", "load", "family", "other"
        )

    def _verify(self, routes: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified edges between each `family` and `other` paired in `routes`."""
        threshold = self._threshold
        records = self._records.select("node", "size", "group", "n_prefix", "shared")
        tiles = lookup_join(
            records, _build_tiles(checkpoint_and_free_shuffles(routes)), ["node"]
        ).groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold, spanning), _EDGE_SCHEMA
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, with all its columns.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    representatives = JaccardJoin(df, shingle_words, threshold).representatives()
    row_hash = F.xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))
    filtered_df = df.withColumn("row_key", row_key()).join(
        representatives, "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(row_hash))
    return restore(filtered_df.withColumn("copy", row_number).where("copy = 1"))


def _with_prefix(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the `n_prefix`, `prefix` and `group` columns.

    Shingles unique to one text take up prefix positions but do not need to be stored.
    """
    num, denom = threshold.as_integer_ratio()
    n_prefix = F.expr(
        f"int(size(shared) - (size * {num} + {denom - 1}) div {denom} + 1)"
    )
    prefix = F.slice("shared", 1, n_prefix)
    group = digest(F.concat_ws(" ", "size", prefix.cast("array<string>")))
    return shingle_sets.withColumns(
        {"n_prefix": n_prefix, "prefix": prefix, "group": group}
    )


def _postings(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    `reach` is the maximum size of a matching set that shares no earlier shingle with the group.
    """
    num, denom = threshold.as_integer_ratio()
    groups = records.groupBy(
        "group", "size", "prefix", F.size("shared").alias("n_shared")
    ).agg(F.max(F.struct("typicality", "node")).alias("best"))
    max_match_size = F.expr(f"(n_shared - place) * {num + denom}L div {num} - size")
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.select(
        "group", "size", "best", "shingle", max_match_size.alias("reach")
    )


def _build_tiles(routes: DataFrame) -> DataFrame:
    """Hash-partition both sides of each family pair into task-sized cells and pair the cells.

    Medium-sized family pairs are split further to spread the work across more tasks.
    """
    spark = routes.sparkSession
    keys = ["family", "other"]
    cells_for_load = f"least(count(1), ceil(sum(load) / {get_task_row_limit(spark)}))"
    cells_for_parallelism = f"least(count(1) div {_MIN_CELL_SIZE}, {math.isqrt(get_shuffle_partitions(spark))})"
    cell_counts = checkpoint_with_metrics(
        routes.groupBy(keys).agg(
            F.expr(f"greatest({cells_for_load}, {cells_for_parallelism}) AS n_cells")
        )
    )
    other_counts = cell_counts.narrowed(
        lambda df: df.toDF("other", "family", "n_opposite")
    )
    cell = F.struct("family", F.pmod(F.xxhash64("node"), "n_cells").alias("cell"))
    other_cell = F.struct(F.col("other").alias("family"), "cell")
    return (
        lookup_join(
            lookup_join(routes, cell_counts, keys, "left"), other_counts, keys, "left"
        )
        .withColumn("cell", F.expr("explode(sequence(0L, n_opposite - 1))"))
        .select(
            "node",
            F.least(cell, other_cell).alias("low"),
            F.greatest(cell, other_cell).alias("high"),
            (cell <= other_cell).alias("is_low"),
            (cell >= other_cell).alias("is_high"),
        )
    )


def _verify_candidates(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Verify a tile's candidate pairs. If `spanning`, skip pairs that are already connected."""
    num, denom = threshold.as_integer_ratio()
    sizes = tile["size"].to_numpy()
    hashes, lengths = flatten_lists(tile["shared"])
    shingle_ids, unique_hashes = pd.factorize(hashes)
    offsets = lengths_to_offsets(lengths)
    last_seen_in = np.full(len(unique_hashes), -1)
    component = np.arange(len(tile))
    left, right, similarity = [], [], []

    for member, candidates in _generate_candidates(
        tile, shingle_ids, offsets, threshold
    ):
        candidates = candidates[component[candidates] != component[member]]
        if not len(candidates):
            continue
        last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
        is_common = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            == member
        )
        intersection = np.add.reduceat(
            is_common, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
        )
        union = sizes[member] + sizes[candidates] - intersection
        matches = np.flatnonzero(intersection * denom >= union * num)
        if spanning:
            to_merge, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component[np.isin(component, to_merge)] = component[member]
            matches = matches[first_indices]
        left += [member] * len(matches)
        right += candidates[matches].tolist()
        similarity += (intersection / union)[matches].tolist()

    a, b = (
        tile["node"].take(pa.array(indices, pa.int64())) for indices in (left, right)
    )
    return pa.table({"a": a, "b": b, "similarity": pa.array(similarity, pa.float64())})


def _generate_candidates(
    tile: pa.Table, shingle_ids: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Prefix-filter group pairs, then yield each low-side member with its high-side candidates."""
    num, denom = threshold.as_integer_ratio()
    is_low = tile["is_low"].to_numpy()
    is_high = tile["is_high"].to_numpy()
    groups = tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_rows = np.unique(groups, return_index=True)

    n_prefix = tile["n_prefix"].to_numpy()[first_rows]
    positions = concat_ranges(offsets[first_rows], n_prefix)
    posting_rows = np.repeat(first_rows, n_prefix)
    prefix_shingles = shingle_ids[positions]
    size = tile["size"].to_numpy()[posting_rows]
    max_size = (offsets[posting_rows + 1] - positions) * (num + denom) // num - size
    index = np.argsort(prefix_shingles)
    n_postings = np.bincount(prefix_shingles)
    index_offsets = lengths_to_offsets(n_postings)
    prefix_offsets = lengths_to_offsets(n_prefix)

    for group in np.unique(groups[is_low]):
        probes = np.arange(prefix_offsets[group], prefix_offsets[group + 1])
        hits = index[
            concat_ranges(
                index_offsets[prefix_shingles[probes]],
                n_postings[prefix_shingles[probes]],
            )
        ]
        probes = np.repeat(probes, n_postings[prefix_shingles[probes]])
        is_candidate = np.zeros(len(first_rows), bool)
        is_candidate[
            groups[
                posting_rows[
                    hits[
                        (size[hits] <= max_size[probes])
                        & (size[probes] <= max_size[hits])
                    ]
                ]
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate[groups] & is_high)
        for member in np.flatnonzero((groups == group) & is_low).tolist():
            yield member, (
                candidates[candidates > member] if is_high[member] else candidates
            )
