"""Field-level merging of records by report number, with conflict reporting and version history.

Amendments omit unchanged fields, so the current state of a report is not simply its latest
record: the latest value has to be resolved separately for each field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.ordered import OrderedGroups
from blotter.operators.ranges import compute_range_bounds, with_range_id
from blotter.operators.skew import aggregate_few_groups, lookup_join
from blotter.runtime import (
    checkpoint_with_metrics,
    row_bytes,
    measure_size_bytes,
    total_bytes,
    union_all,
)
from blotter.schemas import OTHER_FIELDS, REPORT_KEY, quoted

ARRIVAL_ORDER = ("arrival_seq",)

_ARRIVAL_PREFIX = "_arrival_of_"
_PACKED_ARRIVAL_PREFIX = "_packed_arrival_of_"
_SMALL_REPORT_MAX_ROWS = 64


def get_latest_fields(
    records: DataFrame, fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one row per report number, with each field's last non-null value by `order`.

    The aggregation buffer has a fixed size and is partially aggregated before the shuffle, so
    skewed keys add no extra cost. With `ARRIVAL_ORDER`, the result also includes each value's
    arrival sequence and the report's `last_seq`. `OTHER_FIELDS` is merged per map key.
    """
    keyed = _drop_null_keys(records)
    latest = keyed.groupBy(REPORT_KEY).agg(*_latest_value_aggregates(fields, order))
    if OTHER_FIELDS not in fields:
        return latest
    return latest.join(
        _get_latest_other_fields(keyed, order).hint("merge"), REPORT_KEY, "left"
    )


class MergeBatch:
    """A batch of records to upsert into the stored reports.

    The records are read several times and must not change between reads. `keys` holds their
    distinct report numbers, and `size` is their in-memory size in bytes.
    """

    def __init__(
        self,
        records: DataFrame,
        fields: Sequence[str],
        order: Sequence[str] = ARRIVAL_ORDER,
    ):
        self._fields, self._order = fields, order
        column_names = dict.fromkeys([REPORT_KEY, *order, *fields])
        self._records = _drop_null_keys(records).select(*map(quoted, column_names))
        key_bytes = f"32L + octet_length({REPORT_KEY})"
        report_stats = checkpoint_with_metrics(
            self._records.groupBy(REPORT_KEY).agg(
                F.expr(f"count(1) > {_SMALL_REPORT_MAX_ROWS} AS is_long"),
                total_bytes(self._records.schema).alias("size"),
            ),
            records=F.expr("coalesce(sum(size), 0)"),
            keys=F.expr(f"coalesce(sum({key_bytes}), 0)"),
            long_keys=F.expr(f"coalesce(sum(if(is_long, {key_bytes}, 0)), 0)"),
        )
        self.size = report_stats.metrics["records"]
        self.keys = report_stats.narrowed(
            lambda df: df.select(REPORT_KEY), report_stats.metrics["keys"]
        )
        self._long = report_stats.narrowed(
            lambda df: df.filter("is_long").select(REPORT_KEY),
            report_stats.metrics["long_keys"],
        )
        self._short_sizes = report_stats.rows.filter("NOT is_long").select(
            REPORT_KEY, "size"
        )

    def over(
        self,
        stored: DataFrame,
        n_ranges: int,
        out_of_order: bool = False,
        stored_size: int | None = None,
    ) -> DataFrame:
        """Upsert the batch into `stored` and return the result range-partitioned by key.

        Equivalent to applying `merge_changes` to the output of `get_latest_fields`. A single
        shuffle co-locates each report's stored row and new records. Only reports with many
        records are pre-aggregated, so that they cannot skew a partition.
        Pass `stored_size`, in bytes, to avoid scanning `stored` to measure it.
        """
        small_reports = self._records.drop(OTHER_FIELDS)
        inputs = [_nest_as_struct(stored, "_stored")]
        aggregates = _latest_value_aggregates(self._fields, self._order)
        merged_schema = (
            small_reports.groupBy(REPORT_KEY)
            .agg(F.struct(REPORT_KEY, *aggregates))
            .schema[1]
            .dataType
        )
        new_values = _merge_record_array(F.collect_list("_record"), merged_schema)
        other_field_aggs = []
        if self._long.size:
            large_reports = lookup_join(
                small_reports, self._long, [REPORT_KEY], "left_semi"
            )
            small_reports = lookup_join(
                small_reports, self._long, [REPORT_KEY], "left_anti"
            )
            inputs.append(
                _nest_as_struct(
                    aggregate_few_groups(large_reports, REPORT_KEY, *aggregates),
                    "_combined",
                )
            )
            new_values = F.coalesce(new_values, F.first("_combined", ignorenulls=True))
        if OTHER_FIELDS in self._fields:
            inputs.append(_get_latest_other_fields(self._records, self._order))
            other_field_aggs.append(
                F.first(OTHER_FIELDS, ignorenulls=True).alias(OTHER_FIELDS)
            )
        unioned = union_all(
            [_pack_records(small_reports, self._fields, self._order), *inputs]
        )
        bounds = self._bounds(stored, stored_size, n_ranges)
        paired = (
            with_range_id(unioned, REPORT_KEY, bounds)
            .repartitionById(len(bounds) + 1, "_range")
            .groupBy(REPORT_KEY, "_range")
            .agg(
                F.collect_list("_stored").alias("stored"),
                new_values.alias("new"),
                *other_field_aggs,
            )
            .withColumn("old", F.explode_outer("stored"))
        )
        if other_field_aggs:
            with_other_fields = F.col("new").withField(
                OTHER_FIELDS, F.col(OTHER_FIELDS)
            )
            paired = paired.withColumn("new", with_other_fields)
        return _merge_joined_rows(
            paired, stored.columns, paired.schema["new"].dataType.names, out_of_order
        )

    def _bounds(
        self, stored: DataFrame, stored_size: int | None, n_ranges: int
    ) -> list:
        total_size = self.size + (
            measure_size_bytes(stored) if stored_size is None else stored_size
        )
        row_sizes = stored.select(REPORT_KEY, row_bytes(stored.schema).alias("size"))
        return compute_range_bounds(
            union_all([self._short_sizes, row_sizes]), REPORT_KEY, total_size, n_ranges
        )


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(F.col(REPORT_KEY).isNotNull())


def _nest_as_struct(reports: DataFrame, name: str) -> DataFrame:
    return reports.select(REPORT_KEY, F.struct("*").alias(name))


def _order_key_sql(order: Sequence[str]) -> str:
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _latest_value_aggregates(
    fields: Sequence[str], order: Sequence[str]
) -> list[Column]:
    order_key = _order_key_sql(order)
    track_arrivals = tuple(order) == ARRIVAL_ORDER
    aggregates = (
        [F.expr(f"max({order_key})").alias("last_seq")] if track_arrivals else []
    )
    for name in fields:
        if name in (REPORT_KEY, OTHER_FIELDS):
            continue
        order_key_if_present = f"if({quoted(name)} IS NULL, NULL, {order_key})"
        aggregates.append(
            F.expr(f"max_by({quoted(name)}, {order_key_if_present})").alias(name)
        )
        if track_arrivals:
            aggregates.append(
                F.expr(f"max({order_key_if_present})").alias(_ARRIVAL_PREFIX + name)
            )
    return aggregates


def _pack_records(
    records: DataFrame, fields: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Select each record's key and a `_record` struct of its order key (`_place`) and fields."""
    value_columns = (
        quoted(name) for name in fields if name not in (REPORT_KEY, OTHER_FIELDS)
    )
    record = F.struct(F.expr(_order_key_sql(order)).alias("_place"), *value_columns)
    return records.select(REPORT_KEY, record.alias("_record"))


def _merge_record_array(records: Column, schema: StructType) -> Column:
    """Reduce a small array of `_pack_records` structs to the key and the latest field values.

    The values match `_latest_value_aggregates`; an empty array yields null. Most reports have one
    or two records, and folding those is far cheaper than initialising and merging one or two
    aggregates per field for every report.
    """

    def apply_record(acc: Column, record: Column) -> Column:
        def merge_field(name: str) -> Column:
            if name == REPORT_KEY:
                return F.col(REPORT_KEY)
            if name == "last_seq":
                return record["_place"]
            if name.startswith(_ARRIVAL_PREFIX):
                has_value = record[name.removeprefix(_ARRIVAL_PREFIX)].isNotNull()
                return F.when(has_value, record["_place"]).otherwise(acc[name])
            return F.coalesce(
                F.when(record["_place"].isNotNull(), record[name]), acc[name]
            )

        return F.struct(*(merge_field(name).alias(name) for name in schema.names))

    def compare_order_keys(a: Column, b: Column) -> Column:
        # Wrap the keys in structs so that nulls sort first.
        key_a = F.struct(a["_place"])
        key_b = F.struct(b["_place"])
        return F.when(key_a < key_b, -1).when(key_a > key_b, 1).otherwise(0)

    initial_value = F.lit(None).cast(schema.toNullable())
    return F.aggregate(
        F.array_sort(records, compare_order_keys), initial_value, apply_record
    )


def _get_latest_other_fields(keyed: DataFrame, order: Sequence[str]) -> DataFrame:
    return (
        keyed.select(REPORT_KEY, *order, F.explode(OTHER_FIELDS).alias("name", "value"))
        .groupBy(REPORT_KEY, "name")
        .agg(F.expr(f"max_by(value, {_order_key_sql(order)}) AS value"))
        .groupBy(REPORT_KEY)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(name, value))) AS {OTHER_FIELDS}"
            )
        )
    )


def is_arrival_column(name: str) -> bool:
    """Return whether `name` is an arrival sequence column, packed or unpacked."""
    return name == "last_seq" or name.startswith(
        (_ARRIVAL_PREFIX, _PACKED_ARRIVAL_PREFIX)
    )


def pack_arrivals(reports: DataFrame) -> DataFrame:
    """XOR-encode each field's arrival sequence against `last_seq`.

    Most values come from a report's last record and encode to zero, which compresses to almost
    nothing on disk.
    """
    bigint_columns = [name for name, dtype in reports.dtypes if dtype == "bigint"]
    arrivals = [
        name
        for name in bigint_columns
        if name.startswith(_ARRIVAL_PREFIX) and "last_seq" in bigint_columns
    ]
    packed = {
        _PACKED_ARRIVAL_PREFIX
        + name.removeprefix(_ARRIVAL_PREFIX): F.expr(f"{quoted(name)} ^ last_seq")
        for name in arrivals
    }
    return reports.withColumns(packed).drop(*arrivals)


def unpack_arrivals(reports: DataFrame) -> DataFrame:
    """Reverse `pack_arrivals`. Rows that were never packed keep their arrival sequences."""
    packed_columns = [
        name for name in reports.columns if name.startswith(_PACKED_ARRIVAL_PREFIX)
    ]
    arrivals = {}
    for name in packed_columns:
        target = _ARRIVAL_PREFIX + name.removeprefix(_PACKED_ARRIVAL_PREFIX)
        decoded = f"{quoted(name)} ^ last_seq"
        target_exists = target in reports.columns
        arrivals[target] = F.expr(
            f"coalesce({decoded}, {quoted(target)})" if target_exists else decoded
        )
    return reports.withColumns(arrivals).drop(*packed_columns)


def merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    keep_untouched: bool = True,
    out_of_order: bool = False,
) -> DataFrame:
    """Upsert `changes` into `stored`, both with one row per report, and add an `outcome` column.

    Nulls never overwrite stored values. Non-null values do, unless `out_of_order` is set and the
    stored value has an equal or later arrival sequence. Columns present on only one side are kept.
    The outcome is `inserted`, `matched` or `untouched`.
    """
    joined = stored.alias("old").join(
        changes.alias("new"),
        F.expr(f"old.{REPORT_KEY} = new.{REPORT_KEY}"),
        "full" if keep_untouched else "right",
    )
    return _merge_joined_rows(joined, stored.columns, changes.columns, out_of_order)


def _merge_joined_rows(
    joined: DataFrame, old_cols: list[str], new_cols: list[str], out_of_order: bool
) -> DataFrame:
    """Apply the `merge_changes` rules to rows with stored values in `old` and changes in `new`."""

    def merge_other_fields_sql() -> str:
        if OTHER_FIELDS not in new_cols:
            # A value that now arrives as a top-level column supersedes its entry in the map.
            non_null_names = "json_object_keys(to_json(struct(new.*), map('ignoreNullFields', 'true')))"
            return f"map_filter(old.{OTHER_FIELDS}, (name, _) -> NOT array_contains({non_null_names}, name))"
        merged_map = f"map_zip_with(old.{OTHER_FIELDS}, new.{OTHER_FIELDS}, (_, a, b) -> coalesce(b, a))"
        return f"coalesce({merged_map}, new.{OTHER_FIELDS}, old.{OTHER_FIELDS})"

    def merge_column_sql(name: str) -> str:
        field = quoted(name)
        arrival_col = _ARRIVAL_PREFIX + name.removeprefix(_ARRIVAL_PREFIX)
        if name not in old_cols:
            return f"new.{field}"
        if name == OTHER_FIELDS:
            return merge_other_fields_sql()
        if name not in new_cols:
            return f"old.{field}"
        if name == "last_seq":
            return f"greatest(old.{field}, new.{field})"
        merged_value = f"coalesce(new.{field}, old.{field})"
        if out_of_order and arrival_col in old_cols and arrival_col in new_cols:
            return f"if(old.{quoted(arrival_col)} >= new.{quoted(arrival_col)}, old.{field}, {merged_value})"
        return merged_value

    return joined.selectExpr(
        *(
            f"{merge_column_sql(name)} AS {quoted(name)}"
            for name in dict.fromkeys(old_cols + new_cols)
        ),
        f"""CASE
            WHEN old.{REPORT_KEY} IS NULL THEN 'inserted'
            WHEN new.{REPORT_KEY} IS NULL THEN 'untouched'
            ELSE 'matched'
        END AS outcome""",
    )


def build_conflict_report(
    stored: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count, per field, the reports with a value, conflicting values or a forward-filled value.

    Nearly all reports have few rows and are evaluated as a single array. Larger reports are
    grouped by field and value to distribute the work across the cluster.
    """
    # The stored row has a null `arrival_seq`, which inside a struct sorts before every record's.
    timeline = _build_timeline(stored, records, fields).select(
        REPORT_KEY,
        F.struct("arrival_seq").alias("place"),
        F.array(*fields).alias("texts"),
    )
    row_counts = timeline.groupBy(REPORT_KEY).count()
    large_report_keys = checkpoint_with_metrics(
        row_counts.filter(F.col("count") > _SMALL_REPORT_MAX_ROWS).drop("count")
    )

    distinct_values = (
        "array_distinct(array_compact(transform(history, row -> row.texts[i])))"
    )
    small_report_stats = (
        lookup_join(timeline, large_report_keys, [REPORT_KEY], "left_anti")
        .groupBy(REPORT_KEY)
        .agg(F.expr("collect_list(struct(place, texts)) AS history"))
        .selectExpr(f"""
            inline(transform(array_max(history).texts, (last, i) -> named_struct(
                'field_no', i,
                'n_values', if(size(history) = 1, int(last IS NOT NULL), size({distinct_values})),
                'ends_null', last IS NULL)))""")
    )
    large_report_stats = (
        lookup_join(timeline, large_report_keys, [REPORT_KEY], "left_semi")
        .selectExpr(REPORT_KEY, "place.*", "posexplode(texts) AS (field_no, text)")
        .groupBy(REPORT_KEY, "field_no", "text")
        .agg(F.expr("max(arrival_seq) AS seq"))
        .groupBy(REPORT_KEY, "field_no")
        .agg(
            F.expr("count(text) AS n_values"),
            F.expr("max_by(text IS NULL, struct(seq)) AS ends_null"),
        )
    )
    field_defaults = stored.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS field_no", "0L AS n_values"
    )
    field_stats = (
        union_all([small_report_stats, large_report_stats, field_defaults])
        .groupBy("field_no")
        .agg(
            F.expr("count_if(n_values > 0) AS with_value"),
            F.expr("count_if(n_values > 1) AS conflicting"),
            F.expr("count_if(n_values > 0 AND ends_null) AS carried_over"),
            F.expr("max(n_values) AS most_values"),
        )
    )
    field_name = F.get(F.lit(list(fields)), "field_no")
    return field_stats.select(field_name.alias("field_name"), *field_stats.columns[1:])


def build_version_history(
    stored: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `fields` per report, with validity ranges by arrival sequence.

    `from_seq` is null for the stored version and `to_seq` is null for the current one.
    """
    timeline = _build_timeline(stored, records, fields).distinct()
    with_previous = OrderedGroups.of(timeline, [REPORT_KEY], ["arrival_seq"]).scan(
        sum_before={"n_earlier": F.lit(1)},
        last_before={f"old_{name}": F.col(name) for name in fields},
    )
    forward_filled = {name: F.coalesce(name, f"old_{name}") for name in fields}
    has_changed = " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in fields)
    versions = with_previous.then(
        lambda df: df.withColumns(forward_filled).filter(
            f"n_earlier = 0 OR {has_changed}"
        )
    ).scan(
        sum_before={"n_older": F.lit(1)}, first_after={"to_seq": F.col("arrival_seq")}
    )
    return versions.rows.selectExpr(
        REPORT_KEY,
        "n_older + 1 AS version_no",
        "arrival_seq AS from_seq",
        "to_seq",
        *fields,
    )


def _build_timeline(
    stored: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    inputs = [
        records.select(REPORT_KEY, "arrival_seq", *fields),
        stored.select(REPORT_KEY, *fields),
    ]
    return union_all(inputs).filter(F.col(REPORT_KEY).isNotNull())
