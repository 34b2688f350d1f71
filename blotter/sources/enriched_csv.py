"""Read and write enriched incidents as CSV, the exchange format of the dashboard and its users.

Files and single lines use the same record definition: the expected number of fields, each either
fully quoted or free of quotes and line breaks. Files are read line by line, so they are splittable
and a malformed record cannot corrupt the ones after it. A line that is a valid record on its own
is always treated as one. Only the remaining lines are reassembled into multiline records.
"""

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_evaluated_once
from blotter.functions.parsing import parse_integer, parse_number, parse_time
from blotter.operators.ordered import OrderedGroups
from blotter.runtime import checkpoint_with_metrics, union_all
from blotter.schemas import (
    ENRICHED_COLUMNS,
    POSITION_COLUMNS,
    TIME_COLUMNS,
    quoted,
    require_columns,
    build_string_schema,
)
from blotter.sources.published import Output, Version

log = logging.getLogger("blotter")

# Escape quotes by doubling, treat backslashes as literals and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Header names that keep the casing used in the boundary files.
_HEADER_NAMES = {"cra_nam": "CRA_NAM", "neighbo": "NEIGHBO"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

_PARSERS = {
    **dict.fromkeys(TIME_COLUMNS, parse_time),
    **dict.fromkeys(POSITION_COLUMNS, parse_number),
    "index_right": parse_integer,
    "report_delay_days": parse_integer,
}


def stage_csv(df: DataFrame, output: Output) -> Version:
    """Stage `df` as a full version of `output`, written as CSV files with headers."""
    writer = df.withColumnsRenamed(_HEADER_NAMES).write.options(
        header=True, timestampNTZFormat=_TIME_FORMAT, **_CSV_OPTIONS
    )
    return output.stage(writer.csv)


def stage_lines(
    lines: DataFrame, output: Output, csv_column: str = "csv_text"
) -> Version:
    """Stage a column of raw CSV records as files with headers.

    Malformed records would make record boundaries ambiguous, so they are dropped and their count
    is logged.
    """
    observation = Observation()
    is_well_formed = F.col(csv_column).rlike(_record_pattern(ENRICHED_COLUMNS))
    header = ",".join(_HEADER_NAMES.get(name, name) for name in ENRICHED_COLUMNS)
    # The lower 33 bits hold the row number within the partition, and therefore within the file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    records = (
        lines.select(csv_column, is_well_formed.alias("is_record"))
        .observe(observation, F.expr("count_if(is_record IS NOT TRUE) AS malformed"))
        .filter("is_record")
        .select(F.concat_ws("\n", F.when(is_first_row, header), csv_column))
    )
    version = output.stage(records.write.option("maxRecordsPerFile", 0).text)
    log.info("%s: lines left out: %s", output.path, observation.get)
    return version


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed rows from CSV files with headers, or from the output published at `path`.

    Columns are matched by name regardless of case and order, but all files must share one header.
    Malformed lines and records without a valid offense time are dropped and counted in a warning.
    """
    output = Output(spark, path)
    input_path = output.live_versions()[-1].path if output.exists() else path
    lines = spark.read.text(input_path, lineSep="\n")
    header = next(
        (row.value for row in lines.take(1)), ",".join(ENRICHED_COLUMNS)
    ).rstrip("\r")
    columns = [name.lower() for name in next(csv.reader([header]))]
    schema = build_string_schema(map(quoted, columns))
    require_columns(columns, ENRICHED_COLUMNS, f"the CSV in {path}")

    is_valid = _is_usable(_strip_carriage_return(F.col("value")), columns)
    indexed_lines = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )
    reassembled = _reassemble_multiline_records(
        indexed_lines.filter(~is_valid), header, columns, path
    )
    records = union_all([lines.filter(is_valid), reassembled])
    fields = F.from_csv(_strip_carriage_return(F.col("value")), schema, _CSV_OPTIONS)
    return _cast_fields(
        with_columns_evaluated_once(records, {"record": fields}).select("record.*")
    )


def parse_lines(lines: DataFrame, csv_column: str = "csv_text") -> DataFrame:
    """Replace a column of raw CSV records with their typed fields and `is_well_formed`.

    The fields of a malformed record are all null.
    """
    # Spark's parser tolerates stray quotes and wrong field counts, so validate the format first.
    fields = F.from_csv(csv_column, build_string_schema(ENRICHED_COLUMNS), _CSV_OPTIONS)
    record = F.when(F.col(csv_column).rlike(_record_pattern(ENRICHED_COLUMNS)), fields)
    parsed = with_columns_evaluated_once(lines, {"_record": record}).drop(csv_column)
    flattened = parsed.selectExpr(
        "*", "_record.*", "_record IS NOT NULL AS is_well_formed"
    )
    return _cast_fields(flattened.drop("_record"))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Filter the output of `parse_lines` to well-formed rows with a valid offense time."""
    return parsed.filter(F.col("offense_date").isNotNull()).drop("is_well_formed")


def unusable_line_aggregates() -> dict[str, Column]:
    """Return aggregates over `parse_lines` output that count all lines and invalid ones by reason."""
    return {
        "lines": F.count("*"),
        "malformed": F.expr("count_if(NOT is_well_formed)"),
        "without_offense_time": F.expr(
            "count_if(is_well_formed AND offense_date IS NULL)"
        ),
    }


def _record_pattern(columns: Sequence[str]) -> str:
    """Build a regex for a well-formed record, with the offense time as its only capture group."""
    time_index = columns.index("offense_date")
    return rf"\A(?:{_FIELD_PATTERN},){{{time_index}}}({_FIELD_PATTERN})(?:,{_FIELD_PATTERN}){{{len(columns) - time_index - 1}}}\z"


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _is_usable(line: Column, columns: Sequence[str]) -> Column:
    offense_time = F.btrim(
        F.regexp_extract(line, _record_pattern(columns), 1), F.lit('"')
    )
    return F.exists(F.array(offense_time), lambda time: parse_time(time).isNotNull())


def _reassemble_multiline_records(
    lines: DataFrame, header: str, columns: Sequence[str], path: str
) -> DataFrame:
    """Reassemble valid multiline records from `lines` and log how many lines are dropped.

    A multiline record spans from one line with an odd number of quotes to the next such line, with
    no valid single-line record in between.
    """
    with_parity = lines.withColumn("is_odd", F.regexp_count("value", F.lit('"')) % 2)
    ranked = OrderedGroups.of(with_parity, ["file"], ["split", "place"]).scan(
        sum_before={"rank": F.lit(1), "n_odd": F.col("is_odd")}
    )
    line = _strip_carriage_return(F.col("value"))
    is_header = F.lower(F.translate(line, '"', "")) == header.replace('"', "").lower()
    is_well_formed = line.rlike(_record_pattern(columns))
    fragments = checkpoint_with_metrics(
        ranked.rows.withColumns(
            {
                "is_undated": is_well_formed & ~is_header,
                "is_broken": ~is_well_formed & (line != ""),
            }
        ),
        misfit=F.min(F.when((F.col("rank") == 0) & ~is_header, F.col("file"))),
        undated=F.count_if("is_undated"),
        broken=F.count_if("is_broken"),
    )
    if fragments.metrics["misfit"]:
        raise ValueError(
            f"{fragments.metrics['misfit']} does not have the header of the other files"
        )

    reassembled = checkpoint_with_metrics(
        fragments.rows.withColumn(
            "run", F.expr("explode(sequence(n_odd, n_odd + is_odd))")
        )
        .filter("run > 0")
        .groupBy("file", "run")
        .agg(
            F.expr(
                "concat_ws('\\n', sort_array(collect_list(struct(rank, value))).value) value"
            ),
            F.count_if("is_undated").alias("undated"),
            F.count_if("is_broken").alias("broken"),
            F.expr("collect_set(struct(split, place - rank)) AS stretches"),
        )
        .filter("size(stretches) = size(array_distinct(stretches.split))")
        .filter(_is_usable(line, columns)),
        **{name: F.expr(f"coalesce(sum({name}), 0)") for name in ("undated", "broken")},
    )
    dropped_counts = [
        fragments.metrics[name] - reassembled.metrics[name]
        for name in ("broken", "undated")
    ]
    if any(dropped_counts):
        log.warning(
            "%s: dropped %d malformed lines and %d without an offense time",
            path,
            *dropped_counts,
        )
    return reassembled.rows.select("value")


def _cast_fields(df: DataFrame) -> DataFrame:
    empty_to_null = {name: F.expr(f"nullif({name}, '')") for name in ENRICHED_COLUMNS}
    columns = set(df.columns)
    casts = {
        name: parse(F.col(name)) for name, parse in _PARSERS.items() if name in columns
    }
    return with_columns_evaluated_once(df.withColumns(empty_to_null), casts)
