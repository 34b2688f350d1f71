"""Estimate zone totals, including reports whose position is redacted or unusable.

These reports still have a beat, so they are allocated to zones in proportion to that beat's
located reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.operators.skew import lookup_join
from blotter.operators.zones import sum_by_zone_and_label, build_zone_index
from blotter.runtime import checkpoint
from blotter.schemas import POSITION_COLUMNS

_CATEGORY = "offense_category"


class Allocation:
    """Allocation to `zones` of the merged raw `reports` that pass all non-position rules."""

    def __init__(self, reports: DataFrame, zones: DataFrame):
        self._zones = zones
        valid_reports = cleaning.clean_with_optional_position(reports)
        self._counts = checkpoint(
            valid_reports.groupBy("beat", _CATEGORY, *POSITION_COLUMNS).count()
        )
        located = self._counts.filter("longitude IS NOT NULL")
        self._in_zones = checkpoint(
            build_zone_index(zones)
            .join(located, "inner")
            .groupBy("beat", "zone_id", _CATEGORY)
            .agg(F.sum("count").alias("n_placed"))
        )
        beat_totals = located.groupBy("beat").agg(F.sum("count").alias("of_beat"))
        self._shares = (
            lookup_join(self._in_zones, beat_totals, ["beat"])
            .groupBy("beat", "zone_id")
            .agg(F.expr("sum(n_placed) / max(of_beat) AS share"))
        )
        self._hidden = self._counts.filter("longitude IS NULL")

    def totals(self) -> DataFrame:
        """Return the located, `allocated` and total report counts for every zone and category."""
        allocated = lookup_join(self._hidden, self._shares, ["beat"]).selectExpr(
            "zone_id", _CATEGORY, "count * share AS allocated"
        )
        located = self._in_zones.drop("beat")
        totals = sum_by_zone_and_label(
            self._zones, self._counts.select(_CATEGORY), located, allocated
        )
        return totals.withColumn("estimated", F.expr("n_placed + allocated"))

    def hidden_summary(self) -> DataFrame:
        """Return one row counting the reports without a usable position (`hidden`).

        `in_no_zone` counts those that cannot be allocated because their beat maps to no zone.
        """
        zoned_beats = self._shares.selectExpr("beat", "true AS has_zone").distinct()
        return lookup_join(self._hidden, zoned_beats, ["beat"], "left").selectExpr(
            "coalesce(sum(count), 0) AS hidden",
            "coalesce(sum(count) FILTER (WHERE has_zone IS NULL), 0) AS in_no_zone",
        )
