"""Helpers for Spark's configured Hadoop file system and the shared working directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any data. Empty files and directories do not count."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return any(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def atomic_rename(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or directory to its final path, without overwriting.

    If concurrent writers target the same path, all but one get ``FileExistsError``. HDFS rejects their renames.
    On a local or mounted file system a rename would overwrite an existing file, so files are hard-linked instead.
    """
    fs, target = _get_fs_and_path(spark, path)
    source = _get_fs_and_path(spark, draft)[1]
    if fs.exists(target):
        raise FileExistsError(path)
    if fs.getScheme() != "file":
        renamed = fs.rename(source, target)
    elif fs.isDirectory(source):
        renamed = fs.pathToFile(source).renameTo(fs.pathToFile(target))
    else:
        renamed = _try_hard_link(spark, fs.pathToFile(source), fs.pathToFile(target))
    if not renamed:
        raise (
            FileExistsError(path)
            if fs.exists(target)
            else OSError(f"cannot move {draft} to {path}")
        )


def _try_hard_link(spark: SparkSession, source: Any, target: Any) -> bool:
    try:
        getattr(spark._jvm, "java.nio.file.Files").createLink(
            target.toPath(), source.toPath()
        )
    except Py4JJavaError:
        if not target.exists():
            raise
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file. Raise ``FileExistsError`` if it already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    try:
        atomic_rename(spark, staging_path, path)
    finally:
        fs.delete(hadoop_path, False)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mastwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/mastwatch/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet: more overhead than ``materialize``, but much cheaper to reread at scale.

    Also use this for iterative self-joins. A checkpoint keeps Catalyst's size estimate, a product whose digit
    count multiplies with each iteration until planning takes minutes; Parquet files report their actual size.
    """
    return _materialize_to_parquet(rows, new_work_dir(rows.sparkSession, "stage"))


class ScratchSpace:
    """Context manager that stores intermediate results in a temporary directory and deletes it on exit.

    Results needed after the ``with`` block must be saved with the module-level ``stage`` before it exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_dir(spark, label)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in the scratch directory and return a DataFrame that reads them back."""
        return _materialize_to_parquet(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        remove_owned_dir(self._spark, self._folder)


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only use this on one that the caller named and wrote in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it finishes. They are not needed once the result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
