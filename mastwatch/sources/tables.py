"""Versioned tables with atomic commits.

Spark writes each change to a new directory under ``data/``. A small JSON manifest under ``_versions/`` then
lists the directories that make up the table. Readers use the manifest, so they never see a partial write
and can time travel to any earlier version. Nothing is ever deleted: see ``Table.expired_folders``.

The manifest is all that this adds to Spark's own reader and writer. It is needed because a plain append is
neither atomic nor idempotent; if a table format is available, use ``external.CatalogTable`` instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mastwatch import schemas
from mastwatch.functions.times import ISO_TIMESTAMP_OPTIONS
from mastwatch.operators.columns import create_empty_df
from mastwatch.operators.keyed import latest_per_key
from mastwatch.sources import storage
from mastwatch.sources.feeds import evaluate_without_writing
from mastwatch.sources.progress import MicroBatchId

EVENT_DATE = "event_date"

Transform = Callable[[DataFrame], DataFrame]

# Directories above this combined size are already large enough, and too costly to compact within a micro-batch.
_SMALL_SIZE_BYTES = 2**30
# The value Spark uses in the directory name when the partition column is null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_TIMESTAMP_OPTIONS,
}
# Fields may contain line breaks, so the CSV files are not splittable. This limits how much one task has to read.
CSV_MAX_ROWS_PER_FILE = 1_000_000
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | {"maxRecordsPerFile": CSV_MAX_ROWS_PER_FILE},
}
# A null marker that never occurs in the data distinguishes a quoted empty string from an empty field, which is null.
CSV_NULL_MARKER = f"null-{uuid.uuid4().hex}"
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "lineSep": "\n", "nullValue": CSV_NULL_MARKER},
}

# Type widenings that Spark applies when reading older Parquet files.
_ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class RewriteConflictError(RuntimeError):
    """Raised when a concurrent job replaced the rows being rewritten. The other job's commit is left intact."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, its data directories, and the last batch committed by each job.

    ``appended`` lists the directories of newly appended rows, and is None if the commit was not append-only.
    """

    number: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)
    appended: Sequence[str] | None = None

    def includes(self, batch_id: MicroBatchId | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            batch_id is not None
            and self.batches.get(batch_id.job_id, batch_id.number - 1)
            >= batch_id.number
        )


@dataclass(frozen=True)
class Table:
    """A versioned directory of Parquet or CSV files, optionally partitioned by one date or numeric column.

    Writes that pass a micro-batch ID are idempotent. ``keys`` is only stored as metadata, for the change log
    of a ``KeyedTable``. ``file_rows`` sets the maximum number of records per file.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    keys: Sequence[str] = ()
    fold_after: int = 16
    file_rows: int | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_version(1)

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version (numbered from 1), or the latest by default."""
        if number is None:
            number = self._newest_number()
            if number == 0:
                return TableVersion()
        elif not self._has_version(number):
            raise ValueError(f"{self.path} has no version {number}")
        manifest = json.loads(storage.read_text(self.spark, self._version_file(number)))
        return TableVersion(
            number, StructType.fromJson(manifest.pop("schema")), **manifest
        )

    def read(
        self, version: int | None = None, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the table as of a version, by default the latest.

        ``partitions`` limits the read to the given dates or numeric range. Later commits do not affect the result.
        """
        snapshot = self.version(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(snapshot.schema, self._folders(snapshot, partitions))

    def locations(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [self._data_folder(folder) for folder in self.version().folders]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema, lambda current: current.folders, appended=[])

    def append(
        self,
        df: DataFrame,
        batch_id: MicroBatchId | None = None,
        fold: Transform | None = None,
    ) -> None:
        """Append rows, creating the table if needed. ``df`` may omit columns or have narrower types.

        Compaction is tiered: every ``fold_after`` small directories of the same partition and level are merged into
        one at the next level, so the manifest grows logarithmically with the number of appends. ``fold`` is applied
        during compaction and may drop superseded rows.
        """
        schema = self.version().schema or df.schema
        _require_compatible_schema(df.schema, schema)
        added = self._write(df, batch_id)
        snapshot = self._commit(
            schema,
            lambda current: [*current.folders, *added],
            batch_id,
            keep_schema=True,
            appended=added,
        )
        with suppress(RewriteConflictError):
            while to_compact := [
                old
                for new in added
                for old in self._due_for_folding(snapshot, new, bool(fold))
            ]:
                compacted_df = (fold or (lambda x: x))(
                    self._scan(snapshot.schema, to_compact)
                )
                added = self._write(
                    self.rebalanced(compacted_df),
                    tier=_get_compaction_level(to_compact[0]) + 1,
                )
                snapshot = self._commit(
                    schema,
                    lambda current: _replace_dirs(current.folders, to_compact, added),
                    None,
                    True,
                    [],
                )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Add a rebalance hint so small partitions are written as one file and skewed ones are split across tasks."""
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def append_if_any(self, df: DataFrame, batch_id: MicroBatchId) -> None:
        """Append only if ``df`` has rows. Meant for input that is cheap to compute and usually empty, such as rejects."""
        if not df.isEmpty():
            self.append(df, batch_id)

    def replace(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        added = self._write(df, batch_id)
        self._commit(df.schema, lambda _: added, batch_id)

    def reset(self, schema: StructType) -> None:
        """Truncate the table, creating it if needed."""
        self._commit(schema, lambda _: [])

    def replace_partitions(self, df: DataFrame, emptied: Collection[Any] = ()) -> None:
        """Overwrite the partitions present in ``df``, and those in ``emptied`` even if ``df`` has no rows for them."""
        schema = self.version().schema or df.schema
        _require_compatible_schema(df.schema, schema)
        overwritten = self._partition_names(emptied)
        added = self._write(df)
        overwritten |= {_get_partition(folder) for folder in added}
        self._commit(
            schema,
            lambda current: [
                *(
                    old
                    for old in current.folders
                    if _get_partition(old) not in overwritten
                ),
                *added,
            ],
        )

    def rewrite(
        self,
        transform: Transform,
        partitions: Collection[Any] | None = None,
        batch_id: MicroBatchId | None = None,
    ) -> None:
        """Rewrite the table, or the given partitions, by applying ``transform``. Concurrent appends are preserved."""
        snapshot = self.version()
        to_rewrite = set(self._folders(snapshot, partitions))
        if not to_rewrite:
            return
        added = self._write(
            transform(self._scan(snapshot.schema, sorted(to_rewrite))),
            tier=max(map(_get_compaction_level, to_rewrite)) + 1,
        )

        def apply_rewrite(current: TableVersion) -> list[str]:
            if not to_rewrite <= set(current.folders):
                # If a concurrent writer only compacted these directories with newer rows, undo its compactions.
                appends = [
                    self.version(number).appended
                    for number in range(snapshot.number + 1, current.number + 1)
                ]
                if None not in appends:
                    return _replace_dirs(
                        [
                            *snapshot.folders,
                            *(folder for appended in appends for folder in appended),
                        ],
                        to_rewrite,
                        added,
                    )
            return _replace_dirs(current.folders, to_rewrite, added)

        self._commit(snapshot.schema, apply_rewrite, batch_id, keep_schema=True)

    def evolve(self, schema: StructType) -> None:
        """Evolve the schema by adding or widening columns, without rewriting data files."""
        _require_compatible_schema(self.read().schema, schema)
        self._commit(schema, lambda current: current.folders, appended=[])

    def expired_folders(self, keep_versions: int, min_version: int = 1) -> list[str]:
        """Return the directories referenced only by versions older than the last ``keep_versions``.

        A retention job can safely delete them. Versions before ``min_version`` are assumed to have been handled
        by an earlier run and are not scanned for expired directories.
        """
        versions = range(self._newest_number(), 0, -1)
        retained = {
            name
            for n in versions[: max(keep_versions, 1)]
            for name in self.version(n).folders
        }
        candidates = {
            name
            for n in range(min_version, len(versions) - keep_versions + 1)
            for name in self.version(n).folders
        }
        return [self._data_folder(folder) for folder in sorted(candidates - retained)]

    def _due_for_folding(
        self, snapshot: TableVersion, new_folder: str, ignore_size_limit: bool
    ) -> list[str]:
        group_key = _get_partition(new_folder), _get_compaction_level(new_folder)
        group = [
            folder
            for folder in snapshot.folders
            if (_get_partition(folder), _get_compaction_level(folder)) == group_key
        ]
        candidates = [] if len(group) % self.fold_after else group[-self.fold_after :]
        sizes = (
            storage.size_in_bytes(self.spark, self._data_folder(folder))
            for folder in candidates
        )
        return (
            candidates if ignore_size_limit or sum(sizes) <= _SMALL_SIZE_BYTES else []
        )

    def _write(
        self, df: DataFrame, batch_id: MicroBatchId | None = None, tier: int = 0
    ) -> list[str]:
        if batch_id and self.version().includes(batch_id):
            evaluate_without_writing(df)
            return []
        name = f"write=w{uuid.uuid4().hex}-{tier}"
        folder = self._data_folder(name)
        options = _WRITE_OPTIONS[self.file_format] | (
            {"maxRecordsPerFile": self.file_rows} if self.file_rows else {}
        )
        df.write.save(
            folder, self.file_format, partitionBy=self.partition_by, **options
        )
        if self.partition_by is None:
            return [name]
        return [
            f"{name}/{partition}"
            for partition in storage.list_subdirs(self.spark, folder)
        ]

    def _commit(
        self,
        schema: StructType,
        update_folders: Callable[[TableVersion], Sequence[str]],
        batch_id: MicroBatchId | None = None,
        keep_schema: bool = False,
        appended: Sequence[str] | None = None,
    ) -> TableVersion:
        while not (snapshot := self.version()).includes(batch_id):
            stored_schema = schemas.build_schema(
                snapshot.schema if keep_schema and snapshot.schema else schema
            )
            manifest = {
                "folders": list(update_folders(snapshot)),
                "batches": snapshot.batches
                | ({batch_id.job_id: batch_id.number} if batch_id else {}),
                "layout": self._layout(snapshot),
                "appended": appended,
            }
            # Optimistic concurrency: if another job commits this version number first, retry on top of its commit.
            with suppress(FileExistsError):
                manifest_json = json.dumps(
                    manifest | {"schema": stored_schema.jsonValue()}
                )
                storage.create_text(
                    self.spark, self._version_file(snapshot.number + 1), manifest_json
                )
                return TableVersion(snapshot.number + 1, stored_schema, **manifest)
        return snapshot

    def _layout(self, snapshot: TableVersion) -> dict[str, Any]:
        layout = {
            "partition_by": self.partition_by,
            "file_format": self.file_format,
            "keys": list(self.keys),
        }
        if snapshot.layout and snapshot.layout != layout:
            raise ValueError(
                f"{self.path} has the layout {snapshot.layout}, not {layout}"
            )
        return layout

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [self._data_folder(folder) for folder in folders]
        options = _READ_OPTIONS[self.file_format] | {"basePath": f"{self.path}/data"}
        return self.spark.read.load(paths, self.file_format, schema, **options).select(
            *schema.names
        )

    def _folders(
        self, snapshot: TableVersion, partitions: Collection[Any] | None
    ) -> Sequence[str]:
        if partitions is None:
            return snapshot.folders
        if isinstance(partitions, range):
            values = (
                _get_partition(folder).partition("=")[2] for folder in snapshot.folders
            )
            partitions = [
                value
                for value in values
                if value != _NULL_PARTITION_VALUE and int(value) in partitions
            ]
        partition_names = self._partition_names(partitions)
        return [
            folder
            for folder in snapshot.folders
            if _get_partition(folder) in partition_names
        ]

    def _partition_names(self, values: Collection[Any]) -> set[str]:
        if self.partition_by is None:
            raise ValueError(f"{self.path} is not laid out by a column")
        return {
            f"{self.partition_by}={_NULL_PARTITION_VALUE if v is None else v}"
            for v in values
        }

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._has_version(latest + step):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _has_version(self, number: int) -> bool:
        return storage.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _data_folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by a stream and optionally partitioned by a key column.

    Upserts write only the changed rows, and reads return the latest row for each key. Compaction drops
    superseded rows from the change log, which keeps reads cheap.
    """

    REMOVED = "removed"
    _ORDER = "upsert_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        fold_after: int = 8,
    ) -> None:
        self.keys = list(keys)
        self._log = Table(
            spark, path, partition_by, keys=self.keys, fold_after=fold_after
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        metadata_columns = {self.REMOVED: schemas.BOOLEAN, self._ORDER: schemas.BIGINT}
        self._log.create(schemas.build_schema(schema, **metadata_columns))

    def includes(self, batch_id: MicroBatchId) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._log.version().includes(batch_id)

    def upsert(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Upsert one row per key. A row whose optional ``removed`` column is true is a tombstone that deletes the key."""
        self.create(df.schema)
        if self.REMOVED not in df.columns:
            df = df.withColumn(self.REMOVED, lit(False))
        versioned_df = df.withColumn(
            self._ORDER, lit(self._log.version().number).cast("bigint")
        )
        self._log.append(versioned_df, batch_id, fold=self._newest)

    def read(
        self, version: int | None = None, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the latest row per key as of a version (by default the latest), optionally limited to ``partitions``."""
        snapshot = self._log.version(version)
        changes_df = self._log.read(snapshot.number or None, partitions)
        needs_dedup = len(snapshot.folders) > len(
            set(map(_get_partition, snapshot.folders))
        )
        latest_df = self._newest(changes_df) if needs_dedup else changes_df
        return latest_df.filter(~col(self.REMOVED)).drop(self.REMOVED, self._ORDER)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.keys, [self._ORDER]).select(
            *changes_df.columns
        )


def dated_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by event date, such as the event table."""
    return Table(spark, path, partition_by=EVENT_DATE)


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open an existing table with the partitioning, file format and keys recorded in its manifest."""
    layout = Table(spark, path).version().layout
    if not layout:
        raise FileNotFoundError(f"no table at {path}")
    if layout["keys"]:
        return KeyedTable(spark, path, layout["keys"], layout["partition_by"])
    return Table(spark, path, **layout)


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _get_compaction_level(folder: str) -> int:
    """Return how many times the directory's rows have been compacted."""
    return int(folder.partition("/")[0].partition("-")[2] or 0)


def _replace_dirs(
    folders: Sequence[str], removed: Collection[str], added: Sequence[str]
) -> list[str]:
    if not set(removed) <= set(folders):
        raise RewriteConflictError(
            "the table was rewritten by another job in the meantime"
        )
    return [*(folder for folder in folders if folder not in removed), *added]


def _require_compatible_schema(
    source_schema: StructType, target_schema: StructType
) -> None:
    target_types = {
        column.name: column.dataType.simpleString() for column in target_schema
    }
    for column in source_schema:
        type_change = (column.dataType.simpleString(), target_types.get(column.name))
        if (
            type_change[0] != type_change[1]
            and type_change not in _ALLOWED_TYPE_WIDENINGS
        ):
            raise ValueError(
                f"column {column.name} of type {type_change[0]} does not fit {target_schema.simpleString()}"
            )
