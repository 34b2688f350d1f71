"""Data-quality profiling for columns and label hierarchies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint, union_all
from blotter.schemas import NO_LABEL, NO_LATITUDE, REDACTED

PLACEHOLDERS = (NO_LABEL, REDACTED, NO_LATITUDE)

# Expected functional dependencies: each child column should determine its parent column.
LABEL_PARENTS = {
    "beat": "sector",
    "sector": "precinct",
    "offense_code": "offense_code_description",
    "offense_sub_category": "offense_category",
}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, empty, placeholder and distinct counts and max length for each string column."""
    value_counts = (
        df.select(F.posexplode(F.array(*columns)).alias("field_no", "value"))
        .groupBy("field_no", "value")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS field_no", "0L AS n"
    )
    is_placeholder = F.col("value").isin(*PLACEHOLDERS)
    return (
        union_all([value_counts, zero_counts])
        .groupBy(F.get(F.lit(list(columns)), "field_no").alias("field_name"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(if(value = '', n, 0)) AS n_empty"),
            F.sum(F.when(is_placeholder, F.col("n")).otherwise(0)).alias(
                "n_placeholder"
            ),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def find_hierarchy_conflicts(
    incidents: DataFrame, parent_by_child: Mapping[str, str] = LABEL_PARENTS
) -> DataFrame:
    """Return the child-parent label pairs whose parent is not the child's most frequent one."""
    pair_structs_sql = ", ".join(
        f"named_struct('child_column', '{child}', 'child_value', {child}, 'parent_value', {parent})"
        for child, parent in parent_by_child.items()
    )
    child_keys = ["child_column", "child_value"]
    pair_counts = checkpoint(
        incidents.selectExpr(f"inline(array({pair_structs_sql}))")
        .filter(f"child_value <> '{NO_LABEL}' AND parent_value <> '{NO_LABEL}'")
        .groupBy(*child_keys, "parent_value")
        .agg(F.count("*").alias("n"))
    )
    most_frequent_parents = pair_counts.groupBy(child_keys).agg(
        F.expr("min_by(parent_value, struct(-n, parent_value)) AS usual_parent"),
        F.expr("max(n) AS usual_n"),
    )
    return lookup_join(pair_counts, most_frequent_parents, child_keys).filter(
        "parent_value <> usual_parent"
    )
