"""Helpers for reading corpus tables and joining computed results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)

from mastwatch.sources import storage
from mastwatch.sources.archive import table_path

# Composite key that identifies a document even if its doc_id is null or shared by different texts.
DOC_KEY = ("doc", "variant")
DOC_KEY_SCHEMA = "doc bigint, variant int"
# Replaces a null doc_id in the key. It sorts last, so such a row is never chosen as a group's representative.
NULL_ID_SENTINEL = 2**63 - 1

# The compressed size that justifies a task, and the size below which a table may have fewer row groups than cores.
_BYTES_PER_TASK = 256 * 2**10
_SMALL_TABLE_BYTES = 32 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, which holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for the scan to keep the cores busy."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = storage.size_in_bytes(spark, table_path(data_dir, "documents"))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        docs.repartition(num_partitions, "doc_id")
        if size_bytes < _SMALL_TABLE_BYTES and len(docs.inputFiles()) < num_partitions
        else docs
    )


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions. Only rows with the same doc_id and text share a key."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` and the full sanitized text of every row."""
    return docs.select(*key_columns(), sanitized_text().alias("text"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = unused_column_name(docs)
    with_struct = docs.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results``, which has at most one row per ``DOC_KEY``, and add or replace columns derived from it.

    ``build_columns`` receives the document's result as a struct, which is null if there is no match.
    """
    keyed, join_keys = _with_temp_join_key(docs)
    temp_name = unused_column_name(keyed)
    result = col(temp_name)
    join_condition = [
        col(column) == result[field] for column, field in zip(join_keys, DOC_KEY)
    ]
    joined = keyed.join(
        results.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(result))).drop(temp_name, *join_keys)


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOC_KEY`` in ``keys``."""
    keyed, join_keys = _with_temp_join_key(docs)
    row_number_name = unused_column_name(keyed)
    matched = keyed.join(keys.select(*DOC_KEY).toDF(*join_keys), join_keys, "left_semi")
    numbered = matched.withColumn(
        row_number_name,
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    )
    return numbered.filter(col(row_number_name) == 1).drop(row_number_name, *join_keys)


def _with_temp_join_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    join_keys = [unused_column_name(docs) + field for field in DOC_KEY]
    return docs.withColumns(dict(zip(join_keys, key_columns()))), join_keys
