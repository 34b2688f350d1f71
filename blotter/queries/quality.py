"""Cleaning queries and data quality reports for raw and cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, merge, profiling
from blotter.plans import ingestion
from blotter.plans.reports import log_metrics, replace_with_report
from blotter.plans.warehouse import Warehouse
from blotter.runtime import checkpoint, union_all
from blotter.schemas import POSITION_COLUMNS, REPORT_FIELDS, REPORT_KEY
from blotter.sources import enriched_csv
from blotter.sources.inputs import load_repartitioned, load_table


def clean_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the unmerged feed, preserving every offense in a report."""
    warehouse = Warehouse.scratch(spark)
    feed_df = load_table(spark, data_dir, "feed_records", required=REPORT_FIELDS)
    ingestion.clean_unmerged(warehouse, feed_df)
    return warehouse.clean.read()


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by cleaning and return the first rule each one fails."""
    feed_df = load_table(spark, data_dir, "feed_records")
    quarantine_df = ingestion.quarantine_rejected(Warehouse.scratch(spark), feed_df)
    return quarantine_df.select("arrival_seq", REPORT_KEY, "reason")


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many feed records pass each cleaning rule and whether there are duplicates."""
    return cleaning.quality_report(load_table(spark, data_dir, "feed_records"))


def category_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the crime-against distribution before and after cleaning to reveal any bias."""
    return cleaning.category_before_after(load_table(spark, data_dir, "feed_records"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were sent or landed more than once."""
    return cleaning.find_duplicates(load_table(spark, data_dir, "feed_records"))


def offense_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each arrival's offense time against the ISO format and repair it where possible."""
    feed_df = load_table(spark, data_dir, "feed_records")
    arrivals_df = feed_df.selectExpr(
        "arrival_seq", "offense_date AS raw_text"
    ).distinct()
    repaired_df = checkpoint(cleaning.repair_timestamps(arrivals_df, "raw_text"))
    log_metrics("offense times", cleaning.repair_counts(repaired_df))
    return repaired_df


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feed and store columns for nulls, placeholders, distinct values and longest value."""
    return union_all(
        profiling.profile_columns(
            load_table(spark, data_dir, name), REPORT_FIELDS
        ).select(F.lit(name).alias("source_table"), "*")
        for name in ("feed_records", "raw_store")
    )


def location_loss_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offense types that maps undercount due to redacted or invalid coordinates."""
    fields = (REPORT_KEY, "offense_sub_category", *POSITION_COLUMNS)
    changes_df = merge.get_latest_fields(
        load_table(spark, data_dir, "feed_records"), fields
    )
    store_df = load_table(spark, data_dir, "raw_store").select(*fields)
    return cleaning.count_unmappable_reports(merge.merge_changes(store_df, changes_df))


def label_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that conflict with their usual parent, such as a sector in the wrong precinct."""
    return profiling.find_hierarchy_conflicts(load_table(spark, data_dir, "incidents"))


def dashboard_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV into a typed table, dropping malformed lines and invalid times."""
    parsed_df = enriched_csv.parse_lines(
        load_repartitioned(spark, data_dir, "dashboard_lines")
    )
    table = Warehouse.scratch(spark).table("parsed_lines")
    replace_with_report(table, parsed_df, **enriched_csv.unusable_line_aggregates())
    return enriched_csv.filter_valid_lines(table.read())
