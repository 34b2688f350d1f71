"""Utilities for merging half-open `[start, end)` spans and removing them from text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import let


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return a sorted `spans` array per `row_key`."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy("row_key", "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy("row_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def gaps_between(tokens: Column, spans: Column) -> Column:
    """Return the text before, between and after merged `spans`, which index into `tokens`."""

    def extract_gaps(tokens: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(tokens, start + 1, end - start), "")

        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(tokens))
        return F.zip_with(starts, ends, slice_text)

    return let(tokens, extract_gaps)
