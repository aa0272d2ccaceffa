"""External tables, stored in a serving database or registered in a catalog."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mastwatch.operators.columns import create_empty_df
from mastwatch.sources.feeds import evaluate_without_writing
from mastwatch.sources.progress import MicroBatchId
from mastwatch.sources.tables import Table

REALTIME_TABLE = "realtime_alerts"
ENRICHED_TABLE = "enriched_alerts"
# The write date, used as the partition column when these two tables are stored in a directory.
CREATED_ON = "created_on"


class EventStore(Protocol):
    """An append-only table."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Append rows to the table."""

    def read(self) -> DataFrame:
        """Read all rows."""


class ServingStore(Protocol):
    """A serving table that backs a dashboard."""

    def reset(self, schema: StructType) -> None:
        """Truncate the table, creating it if needed."""

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Append rows to the table."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def read(self) -> DataFrame:
        """Read all rows."""


@dataclass(frozen=True)
class JdbcTable:
    """A serving table in a database such as PostgreSQL. The JDBC driver must be on the classpath.

    Spark writes with at most ``connections`` tasks and commits each independently. Overwrites are therefore
    not atomic, and a retried batch may write duplicate rows; duplicates share the same ``alert_id``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    connections: int = 8

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC connector."""
        return {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": str(self.connections),
        }

    def reset(self, schema: StructType) -> None:
        self.replace(create_empty_df(self.spark, schema))

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        df.write.save(format="jdbc", mode="append", **self.options())

    def replace(self, df: DataFrame) -> None:
        df.write.save(format="jdbc", mode="overwrite", **self.options())

    def read(self) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.options())


@dataclass(frozen=True)
class CatalogTable:
    """An event table in one of the session's catalogs, using Iceberg by default.

    Rows are tagged with their micro-batch ID, and a batch that is already in the table is skipped. This gives
    exactly-once writes for formats with atomic appends.
    """

    spark: SparkSession
    name: str
    partition_by: str | None = None
    provider: str = "iceberg"

    _STAMP = "written_by"

    def create(self, schema: StructType) -> None:
        namespace = self.name.rpartition(".")[0]
        if namespace:
            self.spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
            )
        if not self.spark.catalog.tableExists(self.name):
            self.append(create_empty_df(self.spark, schema))

    def append(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        batch_tag = f"{batch_id.job_id}-{batch_id.number:010d}" if batch_id else None
        if (
            batch_tag
            and not self._load().filter(col(self._STAMP) == batch_tag).isEmpty()
        ):
            evaluate_without_writing(df)
            return
        tagged_df = df.withColumn(self._STAMP, lit(batch_tag).cast("string"))
        tagged_df.write.saveAsTable(
            self.name, self.provider, "append", self.partition_by
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current rows, or an earlier snapshot if the format supports time travel."""
        return self._load(versionAsOf=version).drop(self._STAMP)

    def _load(self, **options: int | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        read_options = {
            name: value for name, value in options.items() if value is not None
        }
        return self.spark.read.options(**read_options).table(self.name)


def serving_table(spark: SparkSession, store_uri: str, name: str) -> ServingStore:
    """Return the named table in the serving store at ``store_uri``, a ``jdbc:`` URL or a directory."""
    if store_uri.startswith("jdbc:"):
        return JdbcTable(spark, store_uri, name)
    return Table(
        spark,
        f"{store_uri}/{name}",
        CREATED_ON if name in (REALTIME_TABLE, ENRICHED_TABLE) else None,
    )
