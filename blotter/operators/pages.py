"""Validation, deduplication and decoding of landed responses from the paginated JSON source.

A fetch is one pass through a day's pages. Pages may have been retried, skipped or requested past
the end, so a fetch's valid pages are accepted only up to the first gap.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.names import plain_name_of
from blotter.functions.once import with_columns_evaluated_once
from blotter.functions.parsing import (
    decode_json_member,
    parse_json,
    escape_json_members,
)
from blotter.operators.ordered import OrderedGroups
from blotter.operators.skew import lookup_join
from blotter.runtime import checkpoint, union_all
from blotter.schemas import (
    OTHER_FIELDS,
    OTHER_FIELDS_TYPE,
    REPORT_FIELDS,
    STORED_FIELDS,
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse page bodies into `records` for `decode_records`, and set `fault` on invalid pages.

    A page is valid if its status is 200 and its body is a JSON array containing only objects.
    Invalid pages have null `records`.
    """
    return _parse_bodies(
        pages, escape_json_members(F.col("body")), "map<string, string>"
    )


def check_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `fault` or `n_records`. Skips field values, so is much faster than parsing."""
    validated = _parse_bodies(pages, F.col("body"), "struct<unused: string>")
    return validated.withColumn("n_records", F.array_size("records")).drop("records")


def bad_pages(validated: DataFrame) -> DataFrame:
    """Return each response that has a `fault`, with the request parameters needed to retry it."""
    invalid = validated.filter("fault IS NOT NULL")
    return invalid.select("page_id", "fetch_id", "feed_day", "page_offset", "fault")


def filter_by_feed_day(
    pages: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter pages to an inclusive `feed_day` range. A bound of None leaves that end open."""
    if first_day:
        pages = pages.filter(F.col("feed_day") >= first_day)
    return pages.filter(F.col("feed_day") <= last_day) if last_day else pages


def decode_records(
    parsed: DataFrame, fields: Sequence[str] = STORED_FIELDS
) -> DataFrame:
    """Explode `parse_pages` output into records, with their index in the page and `fields` as text.

    Field names are case-insensitive; if a record has duplicates, the last value is used. If
    `fields` includes `OTHER_FIELDS`, that column collects every field not in `REPORT_FIELDS`.
    """
    records = parsed.select(
        "page_id", "feed_day", F.posexplode("records").alias("record_no", "record")
    )
    non_null_entries = F.expr(
        "reverse(filter(map_entries(record), entry -> entry.value IS NOT NULL))"
    )
    members = F.transform(
        non_null_entries, lambda entry: decode_json_member(entry["key"], entry["value"])
    )
    decoded = with_columns_evaluated_once(records, {"members": members}).selectExpr(
        "*", "members.name names"
    )
    other_fields = F.expr(f"""
        map_from_entries(transform(
            filter(members, (m, i) ->
                m.name NOT IN {REPORT_FIELDS} AND array_position(names, m.name) = i + 1),
            m -> (m.name, (m.text, m.type, page_id))))""").cast(OTHER_FIELDS_TYPE)

    def extract_field(name: str) -> Column:
        text = F.get("members", F.array_position("names", name).cast("int") - 1)["text"]
        return (other_fields if name == OTHER_FIELDS else text).alias(name)

    return decoded.select(
        "page_id", "record_no", "feed_day", *map(extract_field, fields)
    )


class Fetches:
    """The fetches in a table of landed pages.

    Bodies are parsed once and never shuffled; pagination is checked on response metadata only.
    With `decode=False` the records are only counted, which is all that `audit` needs.
    """

    def __init__(self, pages: DataFrame, decode: bool = True):
        self._parsed = checkpoint(parse_pages(pages).drop("body")) if decode else None
        with_counts = (
            self._parsed.withColumn("n_records", F.array_size("records"))
            if decode
            else check_pages(pages)
        )
        self._responses = checkpoint(
            with_counts.selectExpr(
                "page_id",
                "fetch_id",
                "feed_day",
                "page_offset",
                "bigint(page_offset) + page_limit AS end_offset",
                "fault",
                "n_records",
            )
        )
        self._read = _get_contiguous_pages(self._responses)

    def bad_pages(self) -> DataFrame:
        """Return every invalid response with its `fault`."""
        return bad_pages(self._responses)

    def records(
        self, fields: Sequence[str] = (*STORED_FIELDS, OTHER_FIELDS)
    ) -> DataFrame:
        """Return the records of the accepted pages.

        Few pages are excluded, so anti-joining on those keeps the lookup side small.
        """
        if self._parsed is None:
            raise ValueError("these fetches were only counted, not decoded")
        non_empty_ids = self._responses.filter("n_records > 0").select("page_id")
        excluded_ids = non_empty_ids.join(self._read, "page_id", "left_anti")
        accepted_pages = lookup_join(
            self._parsed, excluded_ids, ["page_id"], "left_anti"
        )
        return decode_records(accepted_pages, fields)

    def audit(self) -> DataFrame:
        """Return response, page and record counts per fetch, and a resume offset if incomplete."""
        accepted_pages = self._read.selectExpr(
            "fetch_id", "n_records", "page_offset", "end_offset"
        )
        return (
            union_all(
                [
                    self._responses.select("fetch_id", "page_id", "feed_day", "fault"),
                    accepted_pages,
                ]
            )
            .groupBy("fetch_id")
            .agg(
                F.expr("min(feed_day) AS feed_day"),
                F.expr("count(page_id) AS responses"),
                F.expr("count(fault) AS bad_responses"),
                F.expr("count(n_records) AS pages_read"),
                F.expr("coalesce(sum(n_records), 0) AS records_read"),
                F.expr("count_if(n_records = 0) > 0 AS is_complete"),
                F.expr("coalesce(max_by(end_offset, page_offset), 0) AS resume_offset"),
            )
            .withColumn("resume_offset", F.expr("if(is_complete, NULL, resume_offset)"))
        )


def _parse_bodies(pages: DataFrame, body: Column, record_type: str) -> DataFrame:
    records = parse_json(
        F.when(F.col("http_status") == 200, body), f"array<{record_type}>"
    )
    fault = F.expr("""
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN records IS NULL OR exists(records, record -> record IS NULL) THEN 'bad_body'
        END""")
    return (
        with_columns_evaluated_once(pages, {"records": records})
        .withColumn("fault", fault)
        .withColumn("records", F.expr("if(fault IS NULL, records, NULL)"))
    )


def _get_contiguous_pages(responses: DataFrame) -> DataFrame:
    """Return the latest valid page at each offset, up to a fetch's first gap or empty page."""
    latest = (
        responses.filter("fault IS NULL")
        .groupBy("fetch_id", "page_offset")
        .agg(
            F.expr("max(page_id) AS page_id"),
            F.expr("max_by(end_offset, page_id) AS end_offset"),
            F.expr("max_by(n_records, page_id) AS n_records"),
        )
    )
    is_contiguous = F.expr(
        "page_offset = coalesce(previous.end_offset, 0) AND coalesce(previous.n_records, 1) > 0"
    )
    with_gap_counts = (
        OrderedGroups.of(latest, ["fetch_id"], ["page_offset"])
        .scan(last_before={"previous": F.struct("end_offset", "n_records")})
        .scan(sum_before={"earlier_breaks": (~is_contiguous).cast("int")})
    )
    return with_gap_counts.rows.filter(
        is_contiguous & (F.col("earlier_breaks") == 0)
    ).select(latest.columns)


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Profile each field in the valid pages: first and last day seen, null and non-string counts."""
    fields = (
        _parse_bodies(pages, F.col("body"), "map<string, variant>")
        .select("feed_day", F.explode("records").alias("record"))
        .select("feed_day", F.explode("record").alias("name", "value"))
        .withColumn("kind", F.expr("coalesce(schema_of_variant(value), 'VOID')"))
    )
    field_stats = fields.groupBy(F.lower("name").alias("field_name")).agg(
        F.expr("count(1) AS n_present"),
        F.expr("count_if(kind = 'VOID') AS n_null"),
        F.expr("count_if(kind NOT IN ('VOID', 'STRING')) AS n_not_text"),
        F.expr("min(feed_day) AS first_day"),
        F.expr("max(feed_day) AS last_day"),
    )
    field_name = F.col("field_name")
    return field_stats.select(
        field_name,
        plain_name_of(field_name).alias("column_name"),
        field_name.isin(*REPORT_FIELDS).alias("is_selected"),
        *field_stats.columns[1:],
    )
