"""Tests for parsing and ingesting landed JSON pages. The malformed bodies are synthetic."""

from datetime import date

from blotter.operators.pages import (
    Fetches,
    check_pages,
    decode_records,
    filter_by_feed_day,
    parse_pages,
    detect_schema_drift,
)
from blotter.plans.ingestion import ingest_pages
from blotter.plans.warehouse import Warehouse
from blotter.sources.inputs import load_table
from tests import build
from tests.build import page_response
from tests.compare import collect_sorted


def make_numbered_records(*report_numbers):
    return [{"report_number": number} for number in report_numbers]


def test_valid_page_requires_status_200_and_array_of_objects(spark):
    bad_bodies = [
        '{"error": 1}',
        '[{"a": 1}',
        "[1]",
        "[null]",
        "[[]]",
        "[] x",
        "<html>",
        "",
        None,
    ]
    responses = [
        page_response(0, "[]"),
        page_response(0, "[{}]"),
        page_response(0, "[]", http_status=503),
    ]
    responses += [
        page_response(0, "[]", http_status=None),
        *(page_response(0, body) for body in bad_bodies),
    ]
    faults = [
        row.fault for row in parse_pages(build.pages(spark, *responses)).collect()
    ]
    assert faults == [
        None,
        None,
        "http_error",
        "no_response",
        *["bad_body"] * len(bad_bodies),
    ]


def test_fields_match_case_insensitively_and_decode_as_strings(spark):
    body = r"""[
        {"BEAT": " é ", "Sector": 7, "precinct": {"a": [true]}, "extra": 1},
        {"beat": "given", "BEAT": null, "sector": null},
        {}]"""
    parsed = parse_pages(build.pages(spark, page_response(0, body)))
    decoded = decode_records(parsed, ["beat", "sector", "precinct"]).drop(
        "page_id", "feed_day"
    )
    assert collect_sorted(decoded) == [
        (0, " é ", "7", '{"a":[true]}'),
        (1, "given", None, None),
        (2, None, None, None),
    ]


def test_fetch_is_read_up_to_first_missing_or_empty_page(spark, any_size):
    retried = [
        page_response(0, make_numbered_records("stale")),
        page_response(0, make_numbered_records("A", "B")),
        page_response(0, "cut off"),
    ]
    trailing = [
        page_response(2, []),
        *(
            page_response(offset, make_numbered_records("ghost"))
            for offset in range(4, 20, 2)
        ),
    ]
    with_gap = [
        page_response(0, make_numbered_records("C"), fetch_id=2),
        page_response(4, make_numbered_records("lost"), fetch_id=2),
    ]
    other_pages = [
        page_response(6, [], fetch_id=2),
        page_response(2, [], fetch_id=3),
        page_response(0, None, fetch_id=4),
    ]
    raw_pages = build.pages(spark, *retried, *trailing, *with_gap, *other_pages)
    fetches = Fetches(raw_pages)

    assert collect_sorted(fetches.records().select("report_number")) == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert (
        Fetches(filter_by_feed_day(raw_pages, date(2025, 3, 2), None))
        .records()
        .isEmpty()
    )
    assert fetches.bad_pages().count() == 2
    assert collect_sorted(fetches.audit().drop("feed_day")) == [
        (1, 12, 1, 2, 2, True, None),
        (2, 3, 0, 1, 1, False, 2),
        (3, 1, 0, 0, 0, False, 0),
        (4, 1, 1, 0, 0, False, 0),
    ]


def test_schema_drift_distinguishes_string_from_non_string_values(spark):
    records = [
        {"Units": "2"},
        {"UNITS": 2},
        {"units": None},
        {"units": [1]},
        {"units": "null"},
    ]
    later_page = page_response(0, [{"units": False}], feed_day=date(2025, 4, 1))
    drift = detect_schema_drift(
        build.pages(
            spark,
            page_response(0, records),
            later_page,
            page_response(0, '[{"units": 1}'),
        )
    )
    assert collect_sorted(drift) == [
        ("units", "units", False, 6, 1, 3, date(2025, 3, 1), date(2025, 4, 1))
    ]


def test_ingest_pages_merges_in_arrival_order_and_is_idempotent(spark, warehouse):
    second_page = page_response(
        2, [{"report_number": "A", "beat": "landed first", "sector": "S1"}]
    )
    first_page = page_response(
        0, [{"report_number": "A", "beat": beat} for beat in ("B1", "B2")]
    )
    raw_pages = build.pages(spark, second_page, first_page)
    run = ingest_pages(warehouse, raw_pages)
    assert (run.upsert.inserted, run.failed_fetches.n_rows) == (1, 1)
    assert ingest_pages(warehouse, raw_pages).upsert.inserted == 0
    assert collect_sorted(warehouse.store.read().select("beat", "sector")) == [
        ("B2", "S1")
    ]


def test_envelope_injection_and_malformed_json_are_rejected(spark):
    bodies = [
        '[{"report_number":"B"}]],"x":[1',
        '[{"report_number":"A"}]],"closed":true} garbage',
        '[{}]],"x":[[]',
        '[{}]]},"envelope":{"x":[[]',
        "[{}],[{}]",
        '[{"a": 01}]',
        '[{"a": 1, 2: 3}]',
    ]
    raw_pages = build.pages(spark, *(page_response(0, body) for body in bodies))
    for parse in (parse_pages, check_pages):
        assert [row.fault for row in parse(raw_pages).collect()] == ["bad_body"] * len(
            bodies
        )


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["-141.123456789012345678", "0.0001", "1e3", "-1.00", "-0", "1.50E+2"]
    body = (
        "["
        + ", ".join(f'{{"beat": "a\\": 1.0,", "latitude" : {n} }}' for n in numbers)
        + "]"
    )
    decoded = decode_records(
        parse_pages(build.pages(spark, page_response(0, body)))
    ).collect()
    assert [(row.beat, row.latitude) for row in decoded] == [
        ('a": 1.0,', n) for n in numbers
    ]


def test_undeclared_fields_are_stored_and_merged_by_name(spark, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path, build.store(spark, build.record("A", remarks="old"))
    )
    first_body = """[{"report_number": "A", "Units": 1.50, "flag": true, "note": "true", "gone": null},
        {"report_number": "A", "units": {"z": [1e3, "2"], "a": false}, "remarks": ""}]"""
    second_body = '[{"report_number": "A", "flag": [], "offense_id": 7, "note": null}]'
    for response in (
        page_response(0, first_body),
        page_response(0, second_body, page_id=5),
        page_response(0, second_body, page_id=5),
    ):
        ingest_pages(warehouse, build.pages(spark, response))
    expected = [
        ("block_address", "1XX MAIN ST", "string", None),
        ("flag", "[]", "array", 5),
        ("note", "true", "string", 0),
        ("offense_id", "7", "number", 5),
        ("remarks", "", "string", 0),
        ("units", '{"z":[1e3,"2"],"a":false}', "object", 0),
    ]
    assert (
        collect_sorted(warehouse.store.read_other_fields().drop("report_number"))
        == expected
    )

    warehouse.store.upsert(
        build.feed(spark, build.amendment("A", remarks="from the feed"))
    )
    expected[4] = ("remarks", "from the feed", "string", None)
    assert (
        collect_sorted(warehouse.store.read_other_fields().drop("report_number"))
        == expected
    )


def test_day_filter_is_pushed_down_and_bodies_are_not_shuffled(
    spark, data_dir, as_if_large, capsys
):
    raw_pages = filter_by_feed_day(
        load_table(spark, data_dir, "feed_pages"), date(2025, 7, 1), None
    )
    raw_pages.explain("formatted")
    assert "GreaterThanOrEqual(feed_day,2025-07-01)" in capsys.readouterr().out
    Fetches(raw_pages).records().explain("extended")
    assert "body#" not in capsys.readouterr().out
