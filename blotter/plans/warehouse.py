"""The published outputs of all jobs, under one root directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.selection import MONTH_PARTITIONS
from blotter.plans.store import RawStore
from blotter.runtime import new_scratch_path
from blotter.schemas import REPORT_KEY
from blotter.sources.published import Output, Table


class Warehouse:
    """The pipeline's tables: raw reports, `clean` incidents, `zones` and `enriched` incidents.

    `initial_reports_df` seeds the raw store and is ignored once the store has been published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_reports_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._initial_reports = initial_reports_df

    @classmethod
    def scratch(
        cls, spark: SparkSession, initial_reports_df: DataFrame | None = None
    ) -> "Warehouse":
        """Create a warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), initial_reports_df)

    @cached_property
    def store(self) -> RawStore:
        return RawStore(self.table("raw_store", REPORT_KEY), self._initial_reports)

    @cached_property
    def clean(self) -> Table:
        return self.table("clean_incidents", REPORT_KEY, for_lookups=False)

    @cached_property
    def zones(self) -> Table:
        return self.table("zones")

    @cached_property
    def enriched(self) -> Table:
        return self.table("enriched_incidents", REPORT_KEY, partitions=MONTH_PARTITIONS)

    @cached_property
    def enriched_csv(self) -> Output:
        return self.output("enriched_csv")

    def table(self, name: str, *key_columns: str, **options) -> Table:
        """Return the Parquet table called `name`, passing `options` to `Table`."""
        return Table(self.spark, f"{self.root}/{name}", key_columns, **options)

    def output(self, name: str) -> Output:
        """Return the CSV or GeoJSON output called `name`."""
        return Output(self.spark, f"{self.root}/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream called `name`."""
        return f"{self.root}/streams/{name}"
