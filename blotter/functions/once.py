"""An optimizer barrier that prevents Spark from re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, evaluating each expression only once per row.

    Predicate pushdown inlines projected expressions into filters, so a string would be re-parsed
    for every predicate on its parsed value. A generator (`explode`) blocks that pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_once", F.explode(F.array(values)))
        .withColumns({name: F.expr(f"_once.{name}") for name in columns})
        .drop("_once")
    )
