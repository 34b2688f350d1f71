"""Sliding-window SimHash fingerprints and a Hamming-distance index, as native Spark expressions.

Each of a fingerprint's 64 bits is the majority vote of that bit across the window's feature hashes
(Charikar, 2002). The 64 votes are counted in parallel by bit slicing: a network of bitwise adders
reduces the hashes to a few integers, each holding one binary digit of all 64 counts. A window
costs about five integer operations per feature, all within Spark's generated code.

The index splits a fingerprint into blocks. Two fingerprints within Hamming distance `radius`
differ by at most `radius // BLOCKS` bits in at least one block (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", 2012), so an equi-join on blocks and their
bit-flipped variants has no false negatives.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import strided_range

BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
_LAYERS_PER_METHOD = 4


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Explode the `features` hash array into one row per window: `place`, `size`, `fingerprint`.

    `sizes` must be odd. Windows of each size start every `stride` positions and must fit entirely
    within the array. `place` is the window's start offset.
    """
    passthrough_cols = [name for name in df.columns if name != "features"]
    network = _AdderNetwork()
    majority_wires = []
    for size in sorted(sizes):
        while network.n_inputs < size:
            network.add(f"coalesce(get(features, place + {network.n_inputs}), 0L)")
        majority_wires.append(network.majority())

    offsets = F.explode(strided_range(F.size("features") - min(sizes) + 1, stride))
    windows = df.withColumn("place", offsets).withColumn(
        "room", F.expr("size(features) - place")
    )
    evaluated = network.evaluate(
        windows, [*passthrough_cols, "place", "room"], majority_wires
    )
    when_clauses = " ".join(
        f"WHEN {size} THEN {name}" for size, name in zip(sorted(sizes), majority_wires)
    )
    return (
        evaluated.withColumn("size", F.explode(F.lit(sorted(sizes))))
        .filter("size <= room")
        .select(
            *passthrough_cols,
            "place",
            "size",
            F.expr(f"CASE size {when_clauses} ELSE 0L END AS fingerprint"),
        )
    )


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Emit a row per fingerprint block, with a join `key` of window size, block index and bits."""
    bits = f"(shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {_BLOCK_MASK})"
    key = F.expr(
        f"shiftleft(shiftleft(bigint(size), 2) | block, {_BLOCK_BITS}) | {bits}"
    )
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(BLOCKS)))))
    return blocks.withColumn("key", key).drop("block")


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """Index each window under every `key` needed for lookups within Hamming distance `radius`."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    flip_mask = F.expr(f"explode(array({', '.join(map(str, flip_masks))}))")
    variants = with_block_keys(windows).withColumn("flip", flip_mask)
    return variants.withColumn("key", F.expr("key ^ flip")).drop("flip")


class _AdderNetwork:
    """A network of named bitwise expressions (wires), layered so that each is evaluated once."""

    def __init__(self):
        self.n_inputs = 0
        self._names = (f"wire_{index}" for index in count())
        self._formula: dict[str, str] = {}
        self._layer: dict[str, int] = {}
        self._last_use: dict[str, int] = {}
        self._digits: dict[int, list[str]] = defaultdict(list)

    def add(self, hash_expr: str) -> None:
        """Add a hash expression as an input to the per-bit counts."""
        self.n_inputs += 1
        self._digits[0].append(self._wire(hash_expr))

    def majority(self) -> str:
        """Return the name of a wire holding the bits set in over half of the inputs so far."""
        digits = [self._reduced(digit) for digit in range(self.n_inputs.bit_length())]
        formula, min_votes = "-1L", self.n_inputs // 2 + 1
        for digit in range(len(digits)):
            formula = (
                f"({formula} {'&' if min_votes >> digit & 1 else '|'} {{{digit}}})"
            )
        return self._wire(formula, *digits)

    def evaluate(
        self, df: DataFrame, passthrough_cols: list[str], outputs: list[str]
    ) -> DataFrame:
        """Evaluate the network, returning `passthrough_cols` and the wires in `outputs`."""
        for layer in range(max(self._layer.values()) + 1):
            wires = [
                f"{self._formula[name]} AS {name}" if wire_layer == layer else name
                for name, wire_layer in self._layer.items()
                if wire_layer <= layer
                and (name in outputs or self._last_use.get(name, 0) > layer)
            ]
            df = df.selectExpr(*passthrough_cols, *wires)
            if layer % _LAYERS_PER_METHOD == 0:
                # A no-op explode starts a new codegen method. The JVM does not JIT huge methods.
                df = df.withColumn("cut", F.explode(F.lit([0]))).drop("cut")
        return df

    def _reduced(self, digit: int) -> str:
        """Sum the wires of one binary digit into a single wire, carrying into the next digit."""
        wires = self._digits[digit]
        while len(wires) > 1:
            wires.sort(key=self._layer.get)
            operands, wires[:] = wires[:3], wires[3:]
            sum_formula = "{0} ^ {1} ^ {2}"
            carry_formula = "({0} & {1}) | ({2} & ({0} | {1}))"
            if len(operands) == 2:
                sum_formula = "{0} ^ {1}"
                carry_formula = "{0} & {1}"
            wires.append(self._wire(sum_formula, *operands))
            self._digits[digit + 1].append(self._wire(carry_formula, *operands))
        return wires[0]

    def _wire(self, formula: str, *inputs: str) -> str:
        name = next(self._names)
        self._formula[name] = formula.format(*inputs)
        self._layer[name] = max((self._layer[wire] + 1 for wire in inputs), default=0)
        for wire in inputs:
            self._last_use[wire] = max(self._last_use.get(wire, 0), self._layer[name])
        return name
