"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import SECOND, report_delay
from blotter.operators.skew import lookup_join
from blotter.runtime import coalesce_input_splits
from blotter.schemas import REPORT_KEY

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# The rank error is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 10_000


def build_monthly_report_sketches(feed: DataFrame) -> DataFrame:
    """Return a row count and an HLL sketch of report keys per precinct and month received."""
    return (
        coalesce_input_splits(feed)
        .filter(f"{REPORT_KEY} IS NOT NULL AND precinct IS NOT NULL")
        .groupBy("precinct", F.expr("trunc(date(received_at), 'month') AS month"))
        .agg(
            F.count("*").alias("n_rows"),
            # Hash the key first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(REPORT_KEY), _HLL_BITS).alias("reports"),
        )
    )


def estimate_distinct_reports(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reports per precinct, for each month and overall (period `all`)."""
    return (
        sketches.selectExpr(
            "*", "explode(array(left(string(month), 7), 'all')) AS period"
        )
        .groupBy("precinct", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("reports")).alias("reports_estimate"),
        )
    )


def estimate_delay_quantiles(
    incidents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the reporting delay, in seconds, for each sub-category."""
    delay = report_delay(SECOND)
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        coalesce_input_splits(incidents)
        .filter("offense_sub_category IS NOT NULL AND report_date_time >= offense_date")
        .groupBy("offense_sub_category")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(delay, fractions, _QUANTILE_ACCURACY).alias("delays"),
        )
        .selectExpr(
            "offense_sub_category",
            "n",
            *(
                f"delays[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values that make up at least `share` of the non-null rows, each with an `n_estimate`.

    Estimates are off by at most `error` times the row count, and no value with a frequency below
    `share - error` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and below share")
    # The sketch error is at most 3.5 / max_tracked of the row count, here below `error / 2`.
    max_tracked = math.ceil(8 / error)
    k = min(math.ceil(1 / (share - error)), max_tracked)
    threshold = share - error / 2
    return (
        coalesce_input_splits(df)
        .filter(F.col(column).isNotNull())
        .selectExpr(
            "count(1) AS total", f"approx_top_k({column}, {k}, {max_tracked}) top"
        )
        .selectExpr("total", f"inline(top) AS ({column}, n_estimate)")
        .filter(F.col("n_estimate") >= threshold * F.col("total"))
        .drop("total")
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    key: str = REPORT_KEY,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per stratum and add their sampling `weight`.

    Sampling uses a hash of the unique `key`, so it is deterministic and independent of row order.
    """
    stratified = df.withColumn("_stratum", F.struct(*strata))
    totals = stratified.groupBy("_stratum").agg(F.count("*").alias("_total"))
    uniform_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    # Prefilter to the lowest hashes. The margin keeps the chance of too few rows below 1e-40.
    candidates = lookup_join(stratified, totals, ["_stratum"]).filter(
        uniform_hash * F.col("_total") <= 2 * sample_size + 200
    )
    window = Window.partitionBy("_stratum")
    return (
        candidates.withColumn(
            "_place", F.row_number().over(window.orderBy(uniform_hash, key))
        )
        .filter(F.col("_place") <= sample_size)
        .select(
            *df.columns, (F.col("_total") / F.count("*").over(window)).alias("weight")
        )
    )
