"""Tests for the cleaning rules, their evaluation order, and the reports on rejected records."""

from datetime import datetime

import pytest
from pyspark.sql import Observation

from blotter.operators import cleaning, profiling
from blotter.schemas import INCIDENT_COLUMNS, MissingColumnsError
from tests import build
from tests.build import record
from tests.compare import collect_sorted

RECORDS = (
    record("kept"),
    record("kept", offense_date="2025-3-1 10:0:0"),
    record("dash_category", nibrs_crime_against_category="-", precinct="-"),
    record("dash_precinct", precinct="-", latitude="REDACTED"),
    record("missing_field", precinct=None, offense_date="bad"),
    record("hidden_position 1", longitude="REDACTED", latitude="REDACTED"),
    record("hidden_position 2", longitude="-1.0", latitude="-1.0"),
    record("bad_number", latitude="38,2", beat=None),
    record("bad_time", offense_date="bad"),
    record("not_a_crime", nibrs_crime_against_category="NOT_A_CRIME"),
    record("zero_position", longitude="0.0", latitude="-0"),
    record("kept at -1", longitude="-1", latitude="-1"),
    record("kept on the equator", latitude="0.0"),
    record("kept without labels", neighborhood="-", sector=""),
)


@pytest.fixture(scope="module")
def records(spark):
    return build.feed(spark, *RECORDS)


def test_clean_rows_are_typed_and_deduplicated(records):
    clean_df = cleaning.clean_records(records)
    rows = {row.report_number: row for row in clean_df.collect()}
    assert (clean_df.columns, clean_df.count()) == (list(INCIDENT_COLUMNS), 4)
    assert all(number.startswith("kept") for number in rows)
    assert rows["kept"].asDict() == build.VALID_INCIDENT | {"report_number": "kept"}


def test_rejection_reason_is_first_failed_rule(records):
    reasons = dict(
        cleaning.find_rejected_records(records)
        .select("report_number", "reason")
        .collect()
    )
    report_numbers = (row["report_number"] for row in RECORDS)
    assert reasons == {
        number: number.split()[0]
        for number in report_numbers
        if not number.startswith("kept")
    }


def test_quality_report_counts_remaining_rows_after_each_rule(records):
    report = cleaning.quality_report(records).first()
    observation = Observation()
    assert tuple(report) == (14, 13, True, 11, 9, 8, 6, 5, 4)
    cleaning.clean_records(records, observation).collect()
    assert observation.get == report.asDict()


def test_null_precinct_is_counted_before_cleaning_but_not_after(records):
    expected = [("NOT_A_CRIME", 1, 0), ("PROPERTY", 10, 4)]
    assert collect_sorted(cleaning.category_before_after(records)) == expected


def test_rows_differing_only_in_timestamp_format_are_duplicates(records):
    assert collect_sorted(cleaning.find_duplicates(records)) == [(1, 2, "kept", 2, 2)]


def test_rows_differing_only_in_coordinate_format_are_not_duplicates(spark):
    feed_df = build.feed(
        spark, record("A", latitude="3.0"), record("A", latitude="3.00")
    )
    assert cleaning.clean_records(feed_df).count() == 2


def test_empty_input_returns_typed_empty_output_and_zero_counts(spark):
    empty_df = build.feed(spark)
    assert cleaning.clean_records(empty_df).dtypes == build.incidents(spark).dtypes
    assert collect_sorted(cleaning.quality_report(empty_df)) == [
        (0, 0, False, 0, 0, 0, 0, 0, 0)
    ]
    assert collect_sorted(profiling.profile_columns(empty_df, ["beat"])) == [
        ("beat", 0, 0, 0, 0, 0, None)
    ]


def test_missing_columns_fail_fast_with_column_names(records):
    with pytest.raises(MissingColumnsError, match="precinct, latitude"):
        cleaning.clean_records(records.drop("latitude", "precinct"))


def test_load_typed_selects_available_columns_case_insensitively(spark):
    schema = "extra string, NIBRS_Offense_Code string, OFFENSE_DATE string"
    typed_df = cleaning.load_typed(
        build.make_dataframe(spark, schema, [("x", "030", "2025-1-2")])
    )
    assert list(typed_df.first().asDict().items()) == [
        ("offense_date", datetime(2025, 1, 2)),
        ("offense_code", "030"),
    ]


def test_timestamps_are_kept_repaired_or_marked_invalid(spark):
    cases = {
        "2025-01-02T03:04:05.1": ("2025-01-02T03:04:05.1", "kept"),
        "2025-02-30T00:00:00": ("2025-02-30T00:00:00", "kept"),
        "2025-3-9 2:30:5": ("2025-03-09T02:30:05.000", "repaired"),
        "2025-02-30 00:00:00": (None, "invalid"),
        "2025-01-02 03:04:05.250": (None, "invalid"),
        "2025-01-02": (None, "invalid"),
        None: (None, "invalid"),
    }
    repaired_df = cleaning.repair_timestamps(
        build.make_dataframe(spark, "text string", zip(cases)), "text"
    )
    assert {
        text: (iso, outcome) for text, iso, outcome in repaired_df.collect()
    } == cases
    assert collect_sorted(cleaning.repair_counts(repaired_df)) == [(3, 4)]
    second_pass_df = cleaning.repair_timestamps(
        repaired_df.selectExpr("iso_text AS text").dropna(), "text"
    )
    assert {row.outcome for row in second_pass_df.collect()} == {"kept"}


def test_counts_reports_with_redacted_or_unusable_coordinates(records):
    assert collect_sorted(cleaning.count_unmappable_reports(records)) == [
        ("THEFT", 14, 2, 3, 5 / 14)
    ]


def test_most_frequent_parent_breaks_ties_alphabetically(spark):
    incidents = build.incidents(
        spark, *({"sector": name} for name in ("S2", "S1", "-", "-", None))
    )
    assert collect_sorted(profiling.find_hierarchy_conflicts(incidents)) == [
        ("beat", "B1", "S2", 1, "S1", 1)
    ]
