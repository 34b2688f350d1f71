"""The command line: one subcommand per job, for a person or a scheduler to call."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.polygons import PolygonIndex
from blotter.operators.selection import SELECT_ALL, FIRST_YEAR, Selection
from blotter.operators.zones import build_zone_index
from blotter.plans import dashboard, enrichment, ingestion
from blotter.plans.warehouse import Warehouse
from blotter.queries.catalog import QUERIES, get_query_description
from blotter.runtime import build_session
from blotter.schemas import TABLE_SCHEMAS
from blotter.sources.database import JdbcDatabase
from blotter.sources.enriched_csv import read_csv
from blotter.sources.paged_feed import open_data_url
from blotter.streaming import arrivals, bursts, landing, reports
from blotter.streaming.batches import read_parquet_stream

_STREAMS = ("reports", "distinct", "lateness", "zone-flow", "bursts", "pages")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand named in `arguments`, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Fetch the new days, upsert them and replace the clean table."""
    initial = (
        spark.read.parquet(options.initial_store) if options.initial_store else None
    )
    warehouse = Warehouse(spark, options.warehouse, initial)
    if options.feed:
        feed = spark.read.parquet(options.feed)
        ingestion.run_daily_ingestion(
            warehouse, feed, options.as_of, options.lookback_days
        )
        return
    if options.pages:
        ingestion.ingest_pages(warehouse, spark.read.parquet(options.pages))
    else:
        url = options.url or open_data_url(options.endpoint)
        ingestion.ingest_from_source(
            warehouse, url, options.as_of, options.lookback_days
        )
    ingestion.rebuild_clean(warehouse)
    ingestion.publish_category_shift(warehouse)


def _enrich(spark: SparkSession, options: Namespace) -> None:
    """Store the zones of a GeoJSON file, and replace the enriched table and CSV."""
    incidents = spark.read.parquet(options.incidents) if options.incidents else None
    warehouse = Warehouse(spark, options.warehouse)
    enrichment.run_geo_enrichment(
        warehouse, options.boundaries, incidents, crs_aliases=True
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Apply a batch of records to the raw, clean and enriched tables, and to the CSV."""
    warehouse = Warehouse(spark, options.warehouse)
    changes = enrichment.refresh(
        warehouse, spark.read.parquet(options.records), _index(warehouse)
    )
    changes.groupBy("change_type").count().show()


def _sidebar(spark: SparkSession, options: Namespace) -> None:
    """Publish the values that each filter offers under the given selection."""
    warehouse = Warehouse(spark, options.warehouse)
    dashboard.publish_options(
        warehouse, _read_enriched(warehouse, options), _build_selection(options)
    )


def _analytics(spark: SparkSession, options: Namespace) -> None:
    """Publish a table for every panel of the dashboard."""
    warehouse = Warehouse(spark, options.warehouse)
    selection = _build_selection(options)
    dashboard.publish_analytics(
        warehouse, _read_enriched(warehouse, options, selection), selection
    )


def _map(spark: SparkSession, options: Namespace) -> None:
    """Publish the map's zone layer and point layer."""
    warehouse = Warehouse(spark, options.warehouse)
    enriched = _read_enriched(warehouse, options)
    dashboard.publish_map(
        warehouse, enriched, warehouse.zones.read(), _build_selection(options)
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the selected incidents as CSV."""
    warehouse = Warehouse(spark, options.warehouse)
    selection = _build_selection(options)
    enriched = _read_enriched(warehouse, options, selection)
    export = dashboard.export_filtered(warehouse, enriched, selection)
    print(export.live_versions()[-1].path)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the Parquet files that land in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    interval = options.interval
    schema = TABLE_SCHEMAS["feed_pages" if options.kind == "pages" else "feed_records"]
    landed = read_parquet_stream(spark, options.inbox, schema)
    match options.kind:
        case "reports":
            followers = (
                reports.make_incident_handler(_index(warehouse)),
                reports.follow_daily_counts,
            )
            query = reports.start_upserts(
                landed, warehouse, *followers, interval=interval
            )
        case "distinct":
            query = arrivals.start_distinct_records(
                landed, warehouse, interval=interval
            )
        case "lateness":
            query = arrivals.start_lateness(landed, warehouse, interval=interval)
        case "zone-flow":
            index = _index(warehouse)
            query = arrivals.start_zone_flow(
                landed, warehouse, index, interval=interval
            )
        case "bursts":
            query = bursts.start_bursts(landed, warehouse, interval=interval)
        case _:
            query = landing.start_decoding(landed, warehouse, interval=interval)
    query.awaitTermination()


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Replace a database table with the clean or the enriched incidents."""
    table = getattr(Warehouse(spark, options.warehouse), options.table)
    JdbcDatabase(options.jdbc_url).replace(options.target, table.read())


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _index(warehouse: Warehouse) -> PolygonIndex:
    return build_zone_index(warehouse.zones.read())


def _read_enriched(
    warehouse: Warehouse, options: Namespace, only: Selection = SELECT_ALL
) -> DataFrame:
    if options.csv:
        return read_csv(warehouse.spark, options.csv)
    return warehouse.enriched.read(only.partitions())


def _build_selection(options: Namespace) -> Selection:
    return Selection(
        **{field.name: getattr(options, field.name) for field in fields(Selection)}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="blotter", description="Ingest, map and analyse incident reports."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, run: Callable, has_warehouse: bool = True) -> ArgumentParser:
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if has_warehouse:
            added.add_argument("warehouse", help="root folder of the published tables")
        return added

    ingest = command("ingest", _ingest)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="Parquet table of records")
    source.add_argument(
        "--pages", help="Parquet table of landed JSON pages, all of which are read"
    )
    source.add_argument(
        "--endpoint", help="open-data endpoint that takes $where and $offset"
    )
    source.add_argument(
        "--url", help="URL template with {day}, {next_day}, {limit} and {offset}"
    )
    ingest.add_argument(
        "--as-of", type=date.fromisoformat, help="last day to fetch; default today"
    )
    ingest.add_argument(
        "--lookback-days", type=int, default=0, help="stored days to fetch again"
    )
    ingest.add_argument(
        "--initial-store", help="Parquet table of reports to start from"
    )

    enrich = command("enrich", _enrich)
    enrich.add_argument("boundaries", help="GeoJSON FeatureCollection")
    enrich.add_argument(
        "--incidents", help="Parquet table to enrich; default the clean table"
    )

    command("refresh", _refresh).add_argument(
        "records", help="Parquet table of records"
    )

    for run in (_sidebar, _analytics, _map, _export):
        filtered = command(run.__name__.lstrip("_"), run)
        filtered.add_argument("--csv", help="folder of enriched CSV to read instead")
        for facet in ("years", "months", "days"):
            filtered.add_argument(f"--{facet}", type=int, nargs="*", help="default all")
        for facet in ("neighborhoods", "sub-categories", "precincts"):
            filtered.add_argument(f"--{facet}", nargs="*", help="default all")
        filtered.add_argument("--first-year", type=int, default=FIRST_YEAR)

    stream = command("stream", _stream)
    stream.add_argument("kind", choices=_STREAMS)
    stream.add_argument("inbox", help="folder in which files land")
    stream.add_argument(
        "--interval", help="such as '1 minute'; default is to catch up and stop"
    )

    copy = command("copy", _copy)
    copy.add_argument("table", choices=("clean", "enriched"))
    copy.add_argument("jdbc_url")
    copy.add_argument("target", help="name of the database table")

    query = command("query", _query, has_warehouse=False)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {get_query_description(name)}" for name in QUERIES
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder with the input tables")
    query.add_argument(
        "--output", help="new folder for the result as Parquet; default is to print"
    )
    return parser
