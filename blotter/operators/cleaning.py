"""Clean raw records into incidents, with data quality metrics covering every dropped row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.names import normalize_column_name
from blotter.functions.once import with_columns_evaluated_once
from blotter.functions.parsing import (
    matches_iso_format,
    parse_number,
    parse_time,
    normalize_to_iso,
)
from blotter.runtime import union_all
from blotter.schemas import (
    INCIDENT_COLUMNS,
    NO_LABEL,
    NO_LATITUDE,
    NOT_A_CRIME,
    POSITION_COLUMNS,
    REDACTED,
    REPORT_FIELDS,
    TIME_COLUMNS,
    quoted,
    require_columns,
)

# Validation rules in evaluation order, each mapped to its remaining-row metric, if it has one.
RULES = {
    "dash_category": None,
    "dash_precinct": "after_dashes",
    "hidden_position": "after_hidden",
    "bad_number": "after_bad_numbers",
    "missing_field": None,
    "bad_time": "after_missing",
    "not_a_crime": "after_not_a_crime",
    "zero_position": "rows_clean",
}

_IS_UNUSABLE = f"""latitude = '{NO_LATITUDE}' OR _longitude IS NULL OR _latitude IS NULL
    OR (_longitude = 0 AND _latitude = 0)"""


def load_typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the report fields present in `raw`, normalizing names and parsing timestamps.

    Column names are matched case-insensitively. Coordinates remain strings because the
    validation rules distinguish `-1.0` from `-1`.
    """
    source_names = {name.lower(): name for name in raw.columns}
    columns = []
    for field in REPORT_FIELDS:
        if field in source_names:
            raw_value = F.expr(f"string({quoted(source_names[field])})")
            value = parse_time(raw_value) if field in TIME_COLUMNS else raw_value
            columns.append(value.alias(normalize_column_name(field)))
    return raw.select(*keep, *columns)


def clean_reports(
    merged: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return clean incidents from raw rows that are already deduplicated, without a shuffle.

    The first action on the result populates `observation` with the `quality_report` metrics.
    """
    return _filter_valid_rows(
        _load_complete_reports(merged).withColumn("copies", F.lit(1)), observation
    )


def clean_records(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Deduplicate raw records, then clean them as `clean_reports` does."""
    return _filter_valid_rows(_deduplicate_with_counts(raw), observation)


def validate_reports(merged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed rows with the first failed rule as `reason`, which is null for valid rows."""
    require_columns(merged, REPORT_FIELDS, "the raw records")
    return _with_rejection_reason(load_typed(merged, keep)).drop(
        "_longitude", "_latitude"
    )


def clean_with_optional_position(merged: DataFrame) -> DataFrame:
    """Like `clean_reports`, but set redacted or unusable positions to null and keep the rows."""
    position = F.expr(f"if({_IS_UNUSABLE}, NULL, struct(_longitude, _latitude))")
    placeholder_coords = dict.fromkeys(POSITION_COLUMNS, F.lit("1"))
    df = _with_parsed_coordinates(merged).withColumns(
        {"position": position, **placeholder_coords}
    )
    valid = validate_reports(df, ["position"]).filter("reason IS NULL")
    return valid.withColumns(
        {name: F.col(f"position._{name}") for name in POSITION_COLUMNS}
    ).select(*INCIDENT_COLUMNS)


def quality_report(raw: DataFrame) -> DataFrame:
    """Return one row with the record counts after deduplication and each validation stage."""
    return _with_rejection_reason(_deduplicate_with_counts(raw)).agg(*_funnel_metrics())


def category_before_after(raw: DataFrame) -> DataFrame:
    """Count distinct labelled records per crime-against category, before and after cleaning."""
    return (
        _with_rejection_reason(_filter_labelled(_deduplicate_with_counts(raw)))
        .groupBy("crime_against_category")
        .agg(
            F.expr("count(1) AS n_before"),
            F.expr("count_if(reason IS NULL) AS n_after"),
        )
    )


def compare_categories(merged: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Like `category_before_after`, for already cleaned reports. Reads only the label columns."""
    before, after = (
        df.select("crime_against_category", F.lit(1).alias(name))
        for df, name in (
            (_filter_labelled(_load_complete_reports(merged)), "before"),
            (cleaned, "after"),
        )
    )
    return (
        union_all([before, after])
        .groupBy("crime_against_category")
        .agg(F.count("before").alias("n_before"), F.count("after").alias("n_after"))
    )


def find_rejected_records(raw: DataFrame) -> DataFrame:
    """Return invalid raw records unchanged, with the first failed rule as `reason`."""
    require_columns(raw, REPORT_FIELDS, "the raw records")
    validated = _with_rejection_reason(
        raw, REPORT_FIELDS, [parse_time(F.col(name)) for name in TIME_COLUMNS]
    )
    return validated.filter("reason IS NOT NULL").drop("_longitude", "_latitude")


def find_duplicates(feed: DataFrame) -> DataFrame:
    """Return the size and arrival range of each group of records that are equal after parsing."""
    groups = (
        load_typed(feed, keep=["arrival_seq"])
        .groupBy(*INCIDENT_COLUMNS)
        .agg(
            F.expr("min(arrival_seq) AS first_seq"),
            F.expr("max(arrival_seq) AS last_seq"),
            F.expr("count(1) AS copies"),
            F.expr("count(DISTINCT arrival_seq) AS arrivals"),
        )
    )
    return groups.filter("copies > 1").select(
        "first_seq", "last_seq", "report_number", "copies", "arrivals"
    )


def repair_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Add `iso_text` and the `outcome` (kept, repaired or invalid) for a raw timestamp column."""
    raw = F.col(column)
    is_iso = matches_iso_format(raw)
    repaired = df.withColumn(
        "iso_text", F.when(is_iso, raw).otherwise(normalize_to_iso(raw))
    )
    iso = F.col("iso_text")
    outcome = (
        F.when(iso.isNull(), "invalid").when(iso == raw, "kept").otherwise("repaired")
    )
    return repaired.withColumn("outcome", outcome)


def repair_counts(repaired: DataFrame) -> DataFrame:
    """Return one row counting the `valid` and `invalid` timestamps after `repair_timestamps`."""
    return repaired.selectExpr(
        "count(iso_text) AS valid", "count(1) - count(iso_text) AS invalid"
    )


def count_unmappable_reports(
    reports: DataFrame, by: str = "offense_sub_category"
) -> DataFrame:
    """Count the raw reports with redacted or unusable coordinates for each value of `by`."""
    return (
        _with_parsed_coordinates(reports.filter(F.col(by).isNotNull()))
        .groupBy(by)
        .agg(
            F.expr("count(1) AS reports"),
            F.expr(f"count_if(latitude = '{REDACTED}') AS redacted"),
            F.expr(
                f"count_if(NOT latitude <=> '{REDACTED}' AND ({_IS_UNUSABLE})) AS unusable"
            ),
        )
        .withColumn("lost_share", F.expr("(redacted + unusable) / reports"))
    )


def _load_complete_reports(raw: DataFrame) -> DataFrame:
    require_columns(raw, REPORT_FIELDS, "the raw records")
    return load_typed(raw)


def _deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    return (
        _load_complete_reports(raw)
        .groupBy(*INCIDENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def _filter_labelled(typed: DataFrame) -> DataFrame:
    return typed.filter(
        f"crime_against_category <> '{NO_LABEL}' AND NOT precinct <=> '{NO_LABEL}'"
    )


def _with_parsed_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"_{name}": parse_number(F.col(name)) for name in POSITION_COLUMNS}
    )


def _with_rejection_reason(
    df: DataFrame,
    fields: Sequence[str] = INCIDENT_COLUMNS,
    time_cols: Sequence = TIME_COLUMNS,
) -> DataFrame:
    """Add the parsed coordinates and the first failed rule as `reason`. Nulls pass comparisons."""
    category = fields[INCIDENT_COLUMNS.index("crime_against_category")]
    violations = {
        "dash_category": F.expr(f"{category} = '{NO_LABEL}'"),
        "dash_precinct": F.expr(f"precinct = '{NO_LABEL}'"),
        "hidden_position": F.expr(f"latitude IN ('{REDACTED}', '{NO_LATITUDE}')"),
        "bad_number": F.expr(
            " OR ".join(f"{c} IS NOT NULL AND _{c} IS NULL" for c in POSITION_COLUMNS)
        ),
        "missing_field": F.expr(" OR ".join(f"{name} IS NULL" for name in fields)),
        "bad_time": F.isnull(time_cols[0]) | F.isnull(time_cols[1]),
        "not_a_crime": F.expr(f"{category} = '{NOT_A_CRIME}'"),
        "zero_position": F.expr("_longitude = 0 AND _latitude = 0"),
    }
    reason = F.coalesce(*(F.when(violations[rule], rule) for rule in RULES))
    return with_columns_evaluated_once(_with_parsed_coordinates(df), {"reason": reason})


def _funnel_metrics() -> list[Column]:
    metrics = [
        "coalesce(sum(copies), 0) AS rows_loaded",
        "count(1) AS rows_distinct",
        "count_if(copies > 1) > 0 AS had_duplicates",
    ]
    applied_rules = []
    for rule, metric_name in RULES.items():
        applied_rules.append(f"'{rule}'")
        if metric_name:
            metrics.append(
                f"count(1) - count_if(reason IN ({', '.join(applied_rules)})) AS {metric_name}"
            )
    return [F.expr(metric) for metric in metrics]


def _filter_valid_rows(typed: DataFrame, observation: Observation | None) -> DataFrame:
    validated = _with_rejection_reason(typed)
    if observation is not None:
        validated = validated.observe(observation, *_funnel_metrics())
    return validated.filter("reason IS NULL").selectExpr(
        *(
            f"_{name} AS {name}" if name in POSITION_COLUMNS else name
            for name in INCIDENT_COLUMNS
        )
    )
