"""Run vectorized functions over Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastwatch.llm.arrays import batch_by_size
from mastwatch.llm.corpus import with_struct_fields
from mastwatch.sources import storage

Batches = Iterator[pa.RecordBatch]

# Vectorized code uses tens of bytes per byte of text, so chunks are capped. A longer document gets its own chunk.
CHUNK_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``source`` values, without a shuffle."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_columns(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(values[chunk])), arrow_schema)
            for chunk in batch_by_size(_estimate_byte_sizes(values), chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would inline the expensive call into every filter on its result.
    return with_struct_fields(
        df, arrow_udf(compute_columns, schema).asNondeterministic()(source)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk rows by the byte size of ``payload_col`` and replace each chunk with the columns ``func`` returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in batch_by_size(
                _estimate_byte_sizes(batch[payload_col]), chunk_bytes
            ):
                yield pa.record_batch(dict(func(batch[chunk])), arrow_schema)

    return map_batches(df, process_batches, schema)


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string or numeric list."""
    sizes = (
        pc.multiply(pc.list_value_length(values), 8)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy() + 8


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        path = storage.new_work_dir(spark, "code") + ".zip"
        storage.create_file(spark, path, _zip_package())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
