"""Learn interpretable quality rules from labelled text statistics using sequential covering.

A rule is a conjunction of threshold conditions that classifies a document as junk. It is *grown*
on two thirds of the labelled rows by greedily adding the condition with the highest information
gain, then *pruned* to the prefix that scores best on the holdout third (Cohen, "Fast effective
rule induction", 1995). Covered rows are removed and the next rule is learned on the rest, until a
rule misses the minimum precision or support. Each step is one Spark aggregation over all labelled
rows, and only a histogram of bounded size is collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import isolate_columns, checkpoint_and_free_shuffles
from blotter.llm.text_statistics import RATIOS
from blotter.operators.skew import salted_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FEATURES = ("n_words", *RATIOS)

# Candidate thresholds lie between log-scale histogram bins, with this many bins per power of two.
_BINS_PER_DOUBLING = 16
_RESOLUTION = 1e-4


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is set, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that classifies a document as junk."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"

    def holds(self) -> Column:
        """Return whether a row matches all conditions. A null feature never matches."""
        return F.coalesce(F.expr(str(self)), F.lit(False))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    initial = F.when(F.lit(False), "")
    return reduce(lambda acc, rule: acc.when(rule.holds(), str(rule)), rules, initial)


def base_failed() -> Column:
    """Return whether a row fails the fixed base rules by being too short or too repetitive."""
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, the first learned `rule` that rejects the row, and `kept`.

    `statistics` is the output of `with_statistics`. Null or empty text fails the base rules. Rows
    are evaluated independently, regardless of id or length. Empty input gives empty output.
    """
    evaluated = statistics.withColumns(
        {"base_failed": base_failed(), "rule": first_matching_rule(rules)}
    )
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    min_precision: float = 0.8,
    min_support: float = 0.001,
    seed: int = 0,
) -> list[Rule]:
    """Learn a decision list from the labelled rows that pass the base rules.

    `labels` has a `doc_id` and a `quality` (0 for junk, 1 for good). Labels with a null in either
    column are ignored, and a document with conflicting labels counts as good. A rule must reach
    `min_precision` on the rows it covers, and must cover a `min_support` fraction of the labelled
    rows. Ties are broken by the order of `features`. Returns an empty list if there are no labels.
    """
    df, _ = isolate_columns(
        statistics, "doc_id", "n_words", "n_repeat_words", *features
    )
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_junk"))
    is_holdout = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(3)) == 0
    remaining = checkpoint_and_free_shuffles(
        salted_join(df.filter(~base_failed()), doc_labels, ["doc_id"], "left")
        .filter("is_junk IS NOT NULL")
        .select(*features, "is_junk", is_holdout.alias("held_back"))
        .hint("rebalance")
    )
    min_junk_count = max(2, min_support * remaining.count())

    rules: list[Rule] = []
    while (
        unpruned := _grow_rule(remaining.filter("NOT held_back"), features)
    ).conditions:
        rule, n_junk, n_good = _prune_rule(unpruned, remaining, min_precision)
        if n_junk < max(min_junk_count, min_precision * (n_junk + n_good)):
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.holds())
    return rules


def _grow_rule(df: DataFrame, features: Sequence[str]) -> Rule:
    rule = Rule(())
    while splits := list(_candidate_splits(df.filter(rule.holds()), features)):
        _, condition, n_good = max(splits, key=operator.itemgetter(0))
        rule = Rule((*rule.conditions, condition))
        if not n_good:
            break
    return rule


def _candidate_splits(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[float, Condition, int]]:
    """Yield (gain, condition, good rows covered) for each condition that improves precision."""
    values = F.posexplode(F.array(*(F.col(name).cast("double") for name in features)))
    log_value = F.signum("value") * F.log2(1 + F.abs("value") / _RESOLUTION)
    histogram = (
        df.select("is_junk", values.alias("feature", "value"))
        .dropna()
        .groupBy("feature", F.ceil(log_value * _BINS_PER_DOUBLING).alias("bin"))
        .agg(
            F.count_if("is_junk").alias("n_junk"),
            F.count_if(~F.col("is_junk")).alias("n_good"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    for feature_index, group in groupby(
        sorted(histogram.collect()), operator.attrgetter("feature")
    ):
        bins = list(group)
        total_junk = sum(row.n_junk for row in bins)
        total_good = sum(row.n_good for row in bins)
        junk_below = good_below = 0
        for lower, upper in pairwise(bins):
            junk_below = junk_below + lower.n_junk
            good_below = good_below + lower.n_good
            sides = (junk_below, good_below), (
                total_junk - junk_below,
                total_good - good_below,
            )
            for above, (n_junk, n_good) in enumerate(sides):
                if n_junk * total_good > n_good * total_junk:
                    lift = (
                        n_junk
                        * (total_junk + total_good)
                        / ((n_junk + n_good) * total_junk)
                    )
                    threshold = _round_between(lower.high, upper.low)
                    condition = Condition(
                        features[feature_index], bool(above), threshold
                    )
                    yield n_junk * math.log2(lift), condition, n_good


def _round_between(low: float, high: float) -> float:
    """Return the midpoint of `low` and `high`, rounded to a short decimal between them."""
    return round((low + high) / 2, 1 - math.floor(math.log10(high - low)))


def _prune_rule(
    rule: Rule, df: DataFrame, min_precision: float
) -> tuple[Rule, int, int]:
    """Return the best prefix on the holdout set, with its junk and good counts over all rows.

    A prefix's score is the number of junk rows it covers beyond what `min_precision` requires.
    Ties are broken by the score on all rows, then by the shortest prefix.
    """
    prefixes = [
        Rule(rule.conditions[: index + 1]) for index in range(len(rule.conditions))
    ]
    covered = df.groupBy("held_back", "is_junk").agg(
        F.array(*(F.count_if(prefix.holds()) for prefix in prefixes))
    )
    counts = {
        (is_holdout, is_junk): values
        for is_holdout, is_junk, values in covered.collect()
    }

    def count_covered(index: int, *holdout_flags: bool) -> list[int]:
        return [
            sum(
                counts[flag, is_junk][index]
                for flag in holdout_flags
                if (flag, is_junk) in counts
            )
            for is_junk in (True, False)
        ]

    def score(n_junk: int, n_good: int) -> float:
        return n_junk - min_precision * (n_junk + n_good)

    best_index = max(
        range(len(prefixes)),
        key=lambda i: (
            score(*count_covered(i, True)),
            score(*count_covered(i, True, False)),
        ),
    )
    return prefixes[best_index], *count_covered(best_index, True, False)
