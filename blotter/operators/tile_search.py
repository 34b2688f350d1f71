"""Task-local radius searches over the tiles that `proximity` assigns to each task.

Each tile's source points are indexed in a bounding-box tree. Nodes entirely inside or outside a
target's radius are resolved immediately; only partially overlapping nodes are expanded, in batches.
Each search returns the indices of the rows to output and result columns covering all rows.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SearchResult = tuple[np.ndarray, dict[str, np.ndarray | pa.ChunkedArray]]

_PAIR_BATCH_SIZE = 16_384


class TreeLevel:
    """A tree level with rows grouped into nodes by `labels`. Node `members` stay in time order."""

    def __init__(self, tiles: "Tiles", rows: np.ndarray, labels: np.ndarray):
        order = labels.argsort(kind="stable")
        is_first = np.diff(labels[order], prepend=-1) != 0
        self.members = rows[order]
        self.node_of = is_first.cumsum() - 1
        starts = np.flatnonzero(is_first)
        self.labels = labels[order[starts]]
        self.bounds = np.append(starts, len(rows))
        xyz = tiles.xyz.take(self.members, axis=1)
        self.low, self.high = (
            ufunc.reduceat(xyz, starts, 1) for ufunc in (np.minimum, np.maximum)
        )
        self.is_compact = ((self.high - self.low) ** 2).sum(0) <= tiles.reach**2
        self._stride = tiles.stride
        self._places = self.node_of * self._stride + self.members

    def place(self, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the offset in `members` of each node's first member at or after the given row."""
        return self._places.searchsorted(nodes * self._stride + rows)

    def running(self, values: np.ndarray) -> np.ndarray:
        """Return the prefix sums of `values` in `members` order, starting with zero."""
        return np.append(0, values[self.members].cumsum())


Visitor = Callable[[TreeLevel, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Tiles:
    """Time-sorted rows of complete tiles. `since` indexes the start of each row's lookback."""

    def __init__(
        self,
        rows: pa.Table,
        tile_cols: Sequence[str],
        radius: float,
        lookback: int,
        leaf_size: int,
    ):
        sort_keys = [
            (name, "ascending") for name in ("time", "id") if name in rows.column_names
        ]
        self.rows = rows.sort_by(sort_keys) if sort_keys else rows
        self.count = len(rows)
        self.stride = len(rows) + 8
        self.reach = radius
        self._leaf = leaf_size
        self.xyz = np.stack([self.values(axis) for axis in "xyz"])
        self.time = (
            self.values("time").view(np.int64)
            if lookback
            else np.zeros(self.count, np.int64)
        )
        self.since = self.time.searchsorted(self.time - lookback)
        self.position = self._numbered(["longitude", "latitude"])
        self._tile = self._numbered(tile_cols)

    def values(self, column: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        return self.rows[column].to_numpy()

    def ranks(self, column: str) -> np.ndarray:
        """Return each row's dense rank by `column`, with nulls last."""
        return (
            pc.rank(self.rows[column], tiebreaker="dense").to_numpy().astype(np.int64)
        )

    def meet(
        self, subkey: np.ndarray | int = 0
    ) -> tuple[TreeLevel, np.ndarray, np.ndarray]:
        """Group sources into nodes by tile, side and `subkey`, and match targets to their nodes."""
        side = self.values("_side")
        source_keys, target_keys = (
            (2 * self._tile + s) * self.stride + subkey for s in (side > 0, side < 0)
        )
        sources = np.flatnonzero(self.values("_is_source"))
        level = TreeLevel(self, sources, source_keys[sources])
        targets = np.flatnonzero(
            self.values("_is_target") & np.isin(target_keys, level.labels)
        )
        return level, targets, level.labels.searchsorted(target_keys[targets])

    def descend(self, visit: Visitor) -> None:
        """Traverse top-down, calling `visit` on target-node pairs that overlap the search radius.

        `visit` receives a mask of the nodes entirely within the radius and returns a mask of those
        to expand. All of a target's pairs at one level are passed in the same call.
        """
        root, *pairs = self.meet()
        levels = [root]
        stack = [(0, *self._opened(visit, root, *pairs))]
        while stack:
            depth, targets, nodes = stack.pop()
            if len(targets) == 0:
                continue
            batch_end = targets.searchsorted(targets[:_PAIR_BATCH_SIZE][-1], "right")
            stack.append((depth, targets[batch_end:], nodes[batch_end:]))
            if depth + 1 == len(levels):
                levels.append(self._split(levels[depth]))
            child_level, parents = levels[depth + 1], nodes[:batch_end]
            start, end = (
                child_level.labels.searchsorted((parents + k) * self.stride)
                for k in (0, 1)
            )
            counts = end - start
            children = (end - counts.cumsum()).repeat(counts) + np.arange(counts.sum())
            pairs = self._opened(
                visit, child_level, targets[:batch_end].repeat(counts), children
            )
            stack.append((depth + 1, *pairs))

    def _opened(
        self, visit: Visitor, level: TreeLevel, targets: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_dist_sq = max_dist_sq = 0
        for coords, low, high in zip(self.xyz, level.low, level.high, strict=True):
            target_coords = coords[targets]
            below = low[nodes] - target_coords
            above = target_coords - high[nodes]
            min_dist_sq += np.maximum(np.maximum(below, above), 0) ** 2
            max_dist_sq += np.minimum(below, above) ** 2
        hits = np.flatnonzero(min_dist_sq <= self.reach**2)
        to_expand = hits[
            visit(level, targets[hits], nodes[hits], max_dist_sq[hits] <= self.reach**2)
        ]
        return targets[to_expand], nodes[to_expand]

    def _split(self, level: TreeLevel) -> TreeLevel:
        """Build the next level, splitting small nodes by position and larger ones into octants."""
        has_extent = (level.low < level.high).any(0)[level.node_of]
        rows = level.members[has_extent]
        node = level.node_of[has_extent]
        midpoint = np.minimum(
            (level.low + level.high) / 2, np.nextafter(level.high, -np.inf)
        )
        octant = np.array([1, 2, 4]) @ (self.xyz[:, rows] > midpoint[:, node])
        subkey = np.where(
            np.diff(level.bounds)[node] <= self._leaf, self.position[rows], octant
        )
        return TreeLevel(self, rows, node * self.stride + subkey)

    def _numbered(self, columns: Sequence[str]) -> np.ndarray:
        """Encode each distinct combination of `columns` as an integer ID below `count`."""
        group_ids = np.zeros(self.count, np.int64)
        for column in columns:
            codes = (
                self.rows[column].combine_chunks().dictionary_encode("encode").indices
            )
            composite_keys = pa.array(group_ids * self.stride + codes.to_numpy())
            group_ids = (
                composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return group_ids


def chains(tiles: Tiles) -> SearchResult:
    """Find each row's connected component (`head`) in its tile, and whether that is its home tile.

    Members of a compact node within one lookback window are already connected, so a union with the
    last one is enough. A node is not expanded if those members are in the target's component.
    """
    root = np.arange(tiles.count)

    def visit(
        level: TreeLevel,
        targets: np.ndarray,
        nodes: np.ndarray,
        is_contained: np.ndarray,
    ):
        first = level.place(nodes, tiles.since[targets])
        last = level.place(nodes, targets) - 1
        has_candidates = first <= last
        can_union = is_contained & level.is_compact[nodes]
        a = targets[has_candidates & can_union]
        b = level.members[last[has_candidates & can_union]]
        while (is_disjoint := root[a] != root[b]).any():
            a, b = root[a[is_disjoint]], root[b[is_disjoint]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := root[root]) != root).any():
                root[:] = grandparent
        roots = root[level.members]
        run_id = (np.diff(roots, prepend=-1) != 0).cumsum()
        is_connected = (run_id[np.minimum(first, last)] == run_id[last]) & (
            roots[last] == root[targets]
        )
        return has_candidates & ~can_union & ~is_connected

    tiles.descend(visit)
    is_home = tiles.values("_is_target") & (tiles.values("_side") == 0)
    rows = np.flatnonzero(is_home | (np.bincount(root)[root] > 1))
    return rows, {"head": tiles.values("id")[root], "is_home": is_home}


def forerunners(tiles: Tiles) -> SearchResult:
    """Return the total `weight` and latest time of nearby sources strictly before each target."""
    weight = tiles.values("weight")
    until = tiles.time.searchsorted(tiles.time)
    n_near, n_same_position, latest_row = np.zeros((3, tiles.count), np.int64)

    def visit(
        level: TreeLevel,
        targets: np.ndarray,
        nodes: np.ndarray,
        is_contained: np.ndarray,
    ):
        start, end = (
            level.place(nodes, bound[targets]) for bound in (tiles.since, until)
        )
        matched = np.flatnonzero(is_contained & (start < end))
        prefix_sums = level.running(weight)
        np.add.at(
            n_near,
            targets[matched],
            prefix_sums[end[matched]] - prefix_sums[start[matched]],
        )
        np.maximum.at(latest_row, targets[matched], level.members[end[matched] - 1])
        return ~is_contained & (start < end)

    tiles.descend(visit)
    position_level, targets, nodes = tiles.meet(tiles.position)
    start, end = (
        position_level.place(nodes, bound[targets]) for bound in (tiles.since, until)
    )
    prefix_sums = position_level.running(weight)
    n_same_position[targets] = prefix_sums[end] - prefix_sums[start]
    return np.flatnonzero(n_near), {
        "n_forerunners": n_near,
        "n_same_position": n_same_position,
        "latest_forerunner": tiles.rows["time"].take(latest_row),
    }


def weight_in_reach(threshold: int, tiles: Tiles) -> SearchResult:
    """Sum nearby `weight` per target as `n_near`, stopping if `threshold` is met or unreachable."""
    weight = tiles.values("weight")
    is_split = tiles.values("_is_split")
    n_near = np.zeros(tiles.count, np.int64)

    def visit(
        level: TreeLevel,
        targets: np.ndarray,
        nodes: np.ndarray,
        is_contained: np.ndarray,
    ):
        node_weight = np.diff(level.running(weight)[level.bounds])[nodes]
        upper_bound = n_near[targets] + np.bincount(targets, node_weight)[targets]
        np.add.at(n_near, targets[is_contained], node_weight[is_contained])
        # The upper bound does not apply to split blocks, where other tiles may add more weight.
        return (
            ~is_contained
            & (n_near[targets] < threshold)
            & ((upper_bound >= threshold) | is_split[targets])
        )

    tiles.descend(visit)
    return np.flatnonzero(tiles.values("_is_target")), {"n_near": n_near}


def first_label_in_reach(tiles: Tiles) -> SearchResult:
    """Return `first_label`, the minimum source `label` within each target's radius, if any."""
    rank = tiles.ranks("label")
    sentinel = tiles.count + 1
    min_rank = np.full(tiles.count, sentinel)

    def visit(
        level: TreeLevel,
        targets: np.ndarray,
        nodes: np.ndarray,
        is_contained: np.ndarray,
    ):
        node_min_rank = np.minimum.reduceat(rank[level.members], level.bounds[:-1])[
            nodes
        ]
        np.minimum.at(min_rank, targets[is_contained], node_min_rank[is_contained])
        return node_min_rank < min_rank[targets]

    tiles.descend(visit)
    rank_to_row = np.zeros(sentinel + 1, np.int64)
    rank_to_row[rank] = np.arange(tiles.count)
    labels = tiles.rows["label"].take(rank_to_row[min_rank])
    return np.flatnonzero(min_rank < sentinel), {"first_label": labels}
