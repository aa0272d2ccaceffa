"""A scratch table owned by a single run, which can therefore safely delete its data."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mastwatch.sources import storage
from mastwatch.sources.progress import MicroBatchId
from mastwatch.sources.tables import Table


@dataclass(frozen=True)
class WorkTable(Table):
    """A table that tracks the data directories it writes."""

    _own: set[str] = field(default_factory=set, init=False, compare=False, repr=False)

    @classmethod
    def new(cls, spark: SparkSession, partition_by: str | None = None) -> WorkTable:
        """Create a table in a new subdirectory of the shared work directory."""
        return cls(spark, storage.new_work_dir(spark, "table"), partition_by)

    def free_expired(self) -> None:
        """Delete directories written by this instance that the latest version no longer references.

        Earlier versions become unreadable. Data from other writers is not affected.
        """
        for dir_name in self._own - set(self.version().folders):
            storage.remove_owned_dir(self.spark, self._data_folder(dir_name))
            self._own.remove(dir_name)

    def _write(
        self, df: DataFrame, batch_id: MicroBatchId | None = None, tier: int = 0
    ) -> list[str]:
        dir_names = super()._write(df, batch_id, tier)
        self._own.update(dir_names)
        return dir_names
