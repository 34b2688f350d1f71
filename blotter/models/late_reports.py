"""Predict the probability that an offense is reported late from its type and time of day.

The model uses hierarchical smoothing: each group's observed rate is shrunk towards its parent
group's rate, so rare and unseen labels fall back to a coarser estimate. Training is a single
aggregation of integer counts, which makes it deterministic.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import WEEK
from blotter.operators.ordered import OrderedGroups
from blotter.operators.skew import lookup_join
from blotter.runtime import Measured, checkpoint_with_metrics

# Ordered from coarse to fine. Exactly midnight means that the victim did not know the time.
_FEATURES = {
    "_kind": "coalesce(upper(trim(offense_sub_category)), '')",
    "_time": "if(offense_date = cast(date(offense_date) AS timestamp_ntz), -1, "
    "hour(offense_date) div 4)",
    "_code": "coalesce(offense_code, '')",
}
_PRIOR_INCIDENTS = 30


def is_late(threshold: timedelta = WEEK) -> Column:
    """Return whether the reporting delay is at least `threshold`; null without a report time."""
    return F.col("report_date_time") - F.col("offense_date") >= F.lit(threshold)


@dataclass(frozen=True)
class LateReportModel:
    """Total and late incident counts for each group at each level of the feature hierarchy."""

    groups: Measured

    @classmethod
    def fit(
        cls, incidents: DataFrame, threshold: timedelta = WEEK
    ) -> "LateReportModel":
        """Fit the model on the incidents that have a report time."""
        leaf_counts = (
            _with_features(incidents.filter("report_date_time IS NOT NULL"))
            .groupBy(*_FEATURES)
            .agg(
                F.count("*").alias("_n"), F.count_if(is_late(threshold)).alias("_late")
            )
        )
        groups = leaf_counts.rollup(*_FEATURES).agg(
            F.expr(f"{len(_FEATURES)} - bit_count(grouping_id()) AS _depth"),
            F.expr("sum(_n) AS _n"),
            F.expr("sum(_late) AS _late"),
        )
        return cls(
            checkpoint_with_metrics(
                groups, share=F.expr("coalesce(sum(_late) / sum(_n), 0.5d)")
            )
        )

    def score(self, incidents: DataFrame) -> DataFrame:
        """Add the predicted probability `p_late`. Report times and numbers are not used."""
        scored = _with_features(incidents).withColumn(
            "p_late", F.lit(self.groups.metrics["share"])
        )
        smoothed_rate = F.expr(
            f"coalesce((_late + {_PRIOR_INCIDENTS} * p_late) / (_n + {_PRIOR_INCIDENTS}), p_late)"
        )
        for depth in range(1, len(_FEATURES) + 1):
            keys = list(_FEATURES)[:depth]
            scored = lookup_join(scored, self._level(keys), keys, "left")
            scored = scored.withColumn("p_late", smoothed_rate).drop("_n", "_late")
        return scored.select(*incidents.columns, "p_late")

    def quality(self, scored: DataFrame) -> DataFrame:
        """Return one row with the ROC AUC and the mean squared error against `is_late`.

        `baseline_error` is the error of always predicting the training base rate.
        """
        base_rate = self.groups.metrics["share"]
        counts = scored.groupBy("p_late").agg(
            F.expr("double(count_if(is_late)) AS late"),
            F.expr("double(count_if(NOT is_late)) AS soon"),
        )
        ranked = OrderedGroups.of(counts, [], ["p_late"])
        scores = ranked.scan(sum_before={"soon_below": F.col("soon")}).rows

        def build_mse_sql(p: str) -> str:
            return f"try_divide(sum(late * pow(1 - {p}, 2) + soon * pow({p}, 2)), sum(late + soon))"

        return scores.selectExpr(
            "try_divide(sum(late * (soon_below + soon / 2)), sum(late) * sum(soon)) AS roc_area",
            f"{build_mse_sql('p_late')} AS squared_error",
            f"{build_mse_sql(f'{base_rate}d')} AS baseline_error",
        )

    def _level(self, keys: list[str]) -> Measured:
        return self.groups.narrowed(
            lambda df: df.filter(F.col("_depth") == len(keys)).select(
                *keys, "_n", "_late"
            )
        )


def _with_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
