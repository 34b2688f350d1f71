"""Export published tables to a relational database for tools that cannot read Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC target. Its driver JAR must be on Spark's classpath."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    batch_size: int = 10_000

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite `table` with `rows` using batched inserts from the executors."""
        options = {
            "numPartitions": str(self.max_connections),
            "batchsize": str(self.batch_size),
        }
        rows.write.jdbc(self.url, table, "overwrite", {**options, **self.properties})
