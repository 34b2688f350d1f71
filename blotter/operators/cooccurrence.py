"""Co-occurrence of offense codes within a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint_with_metrics
from blotter.schemas import DRAFT_REPORT_NUMBER, REPORT_KEY


def code_pairs(feed: DataFrame, code_col: str = "nibrs_offense_code") -> DataFrame:
    """Return each co-occurring code pair with its joint and per-code report counts and its lift.

    The aggregation state per report is its set of codes, which is bounded by the code list
    regardless of record count. Reports with the same set are counted together, so pairs are
    generated once per distinct set.
    """
    baskets = checkpoint_with_metrics(
        feed.filter(
            (F.col(REPORT_KEY) != DRAFT_REPORT_NUMBER) & F.col(code_col).isNotNull()
        )
        .groupBy(REPORT_KEY)
        .agg(F.sort_array(F.collect_set(code_col)).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("n")),
        reports=F.expr("coalesce(sum(n), 0)"),
    )
    items = baskets.rows.selectExpr(
        "codes", "n", "posexplode(codes) AS (place, code_a)"
    )
    pair_counts = (
        items.selectExpr("*", "explode(slice(codes, place + 2, size(codes))) AS code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("n_both"))
    )
    counts_a = checkpoint_with_metrics(
        items.groupBy("code_a").agg(F.sum("n").alias("n_a"))
    )
    counts_b = counts_a.narrowed(lambda df: df.toDF("code_b", "n_b"))
    return lookup_join(
        lookup_join(pair_counts, counts_a, ["code_a"]), counts_b, ["code_b"]
    ).selectExpr(
        "code_a",
        "code_b",
        "n_both",
        "n_a",
        "n_b",
        f"double(n_both) * {baskets.metrics['reports']} / (double(n_a) * n_b) AS lift",
    )
