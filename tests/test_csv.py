"""Tests for reading and writing the enriched CSV. Edge-case and malformed inputs are synthetic."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from blotter.plans.warehouse import Warehouse
from blotter.schemas import ENRICHED_COLUMNS, MissingColumnsError
from blotter.sources.enriched_csv import (
    unusable_line_aggregates,
    parse_lines,
    read_csv,
    stage_csv,
    filter_valid_lines,
)
from tests import build
from tests.compare import collect_sorted

FIELDS = build.VALID_INCIDENT | {
    "report_number": "R",
    "geometry": "POINT (3 3)",
    "index_right": 0,
}
EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "\r\n",
    " x ",
    " ",
    "NA",
    "#é",
]
TEXTS_STRATEGY = st.lists(
    st.text('a ,"\\\n\r\t#é', min_size=1, max_size=6), min_size=30, max_size=30
)


def to_csv_line(**overrides) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        (FIELDS | overrides).get(name) for name in ENRICHED_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n")


def parse(spark, lines):
    return parse_lines(build.make_dataframe(spark, "dashboard_lines", enumerate(lines)))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@example(EDGE_CASE_TEXTS)
@given(TEXTS_STRATEGY)
def test_csv_round_trip_preserves_special_characters(spark, texts):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    incidents_df = build.incidents(
        spark, *({"report_number": text, "offense_date": timestamp} for text in texts)
    )
    enriched_df = incidents_df.selectExpr(
        "*",
        "'P' geometry",
        "1L index_right",
        "string(NULL) cra_nam",
        "report_number neighbo",
    )
    output = Warehouse.scratch(spark).enriched_csv
    output.publish(stage_csv(enriched_df, output))
    assert collect_sorted(read_csv(spark, output.path)) == collect_sorted(enriched_df)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@example(EDGE_CASE_TEXTS)
@given(TEXTS_STRATEGY)
def test_parse_lines_matches_stdlib_csv(spark, texts):
    parsed_df = parse(
        spark,
        (to_csv_line(report_number=text, beat=text, neighbo=text) for text in texts),
    )
    actual = parsed_df.select("report_number", "beat", "neighbo").collect()
    assert actual == [(text, text, text) for text in texts]


def test_invalid_lines_are_dropped_and_invalid_values_become_null(spark):
    malformed_lines = [
        to_csv_line() + ",extra",
        "a,b",
        to_csv_line().replace("HILL", 'HI"LL'),
        to_csv_line() + '"open',
        "",
    ]
    invalid_date_lines = [
        ",".join(ENRICHED_COLUMNS),
        to_csv_line(offense_date="2025-02-30"),
    ]
    invalid_values_line = to_csv_line(
        report_date_time="soon", latitude="n/a", index_right="1.0"
    ).replace("HILL", '""')
    parsed_df = parse(
        spark, [*malformed_lines, *invalid_date_lines, invalid_values_line]
    )
    assert collect_sorted(parsed_df.agg(*unusable_line_aggregates().values())) == [
        (8, 5, 2)
    ]
    null_columns = {
        name
        for name, value in filter_valid_lines(parsed_df).first().asDict().items()
        if value is None
    }
    assert null_columns == {
        "report_date_time",
        "latitude",
        "index_right",
        "neighborhood",
        "cra_nam",
        "neighbo",
    }


def test_read_csv_resolves_columns_by_header_and_drops_malformed_records(
    spark, tmp_path
):
    csv_path = tmp_path / "archive.csv"
    records = [
        to_csv_line(neighbo="last"),
        to_csv_line() + ",extra",
        "a,b,2025-01-01",
        to_csv_line(offense_date="never"),
    ]
    csv_path.write_bytes(
        "\r\n".join([",".join(ENRICHED_COLUMNS).upper(), *records, ""]).encode()
    )
    assert collect_sorted(
        read_csv(spark, str(tmp_path)).select("offense_code", "neighbo")
    ) == [("030", "last")]

    csv_path.write_text("report_number,offense_date\n")
    with pytest.raises(MissingColumnsError, match="neighborhood"):
        read_csv(spark, str(csv_path))


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_malformed_records_are_counted_without_losing_valid_records(
    spark, tmp_path, caplog, split_bytes
):
    valid_lines = [
        to_csv_line(report_number=n, beat="two\r\n\nlines" if n % 3 else "B1")
        for n in range(101)
    ]
    unclosed_quote = to_csv_line().replace("HILL", '"HILL')
    stray_quote = to_csv_line().replace("HILL", 'HILL"')
    records = [
        valid_lines[0],
        unclosed_quote,
        *valid_lines[1:3],
        unclosed_quote,
        valid_lines[3],
        stray_quote,
        *valid_lines[4:],
        unclosed_quote,
    ]
    records.append(to_csv_line(offense_date="never"))
    (tmp_path / "a.csv").write_bytes(
        "\n".join([",".join(ENRICHED_COLUMNS), *records]).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        actual = collect_sorted(read_csv(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == collect_sorted(
        filter_valid_lines(parse(spark, valid_lines)).drop("line_id")
    )
    assert "dropped 4 malformed lines and 1 without an offense time" in caplog.text


def test_header_mismatch_error_includes_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(ENRICHED_COLUMNS), to_csv_line(), to_csv_line()])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join([",".join(ENRICHED_COLUMNS[::-1]), to_csv_line()])
    )
    with pytest.raises(ValueError, match="b.csv does not have the header"):
        read_csv(spark, str(tmp_path))
