"""CSV readers and writers for registry exports and tower lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from mastwatch import schemas
from mastwatch.functions.values import finite_or_null
from mastwatch.operators.columns import with_column_evaluated_once, conform_to_schema
from mastwatch.operators.keyed import lookup_join
from mastwatch.sources.tables import CSV_NULL_MARKER, Table, open_table

# Maps schema column names to the registry's header names where they differ.
HEADER_ALIASES = {"range_m": "range", "average_signal": "averageSignal"}

_QUOTE_OPTIONS = {"escape": '"'}
_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_DECIMAL_NUMBER = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


@dataclass(frozen=True)
class RegistryExport:
    """A registry export stored as headerless CSV.

    Large files are read in parallel splits unless ``multiline`` is set, which lets quoted fields span lines.
    """

    path: str
    multiline: bool = False

    @classmethod
    def write(cls, cells_df: DataFrame, path: str) -> RegistryExport:
        """Write registry rows to a new directory."""
        cells_df.select(*schemas.REGISTRY_EXPORT.names).write.csv(
            path,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_QUOTE_OPTIONS,
        )
        return cls(path, multiline=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the registry rows. Malformed numbers become null."""
        return spark.read.csv(
            self.path,
            schemas.REGISTRY_EXPORT,
            multiLine=self.multiline,
            nullValue=CSV_NULL_MARKER,
            **_QUOTE_OPTIONS,
        )


def csv_table(spark: SparkSession, path: str) -> Table:
    """Return a table stored as CSV files with headers, such as the tower list."""
    return Table(spark, path, file_format="csv")


def read_tower_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a tower list from a table written by a registry job, CSV files with headers, or Parquet.

    Missing columns are filled with null. If there is no ``entry_id`` column, IDs are assigned in file order.
    """
    if Table(spark, path).exists():
        towers_df = open_table(spark, path).read()
    elif path.rstrip("/").endswith(".parquet"):
        towers_df = spark.read.parquet(path)
    else:
        towers_df = parse_headed_lines(read_lines(spark, path), schemas.TOWER_LIST)
    if "entry_id" not in towers_df.columns:
        towers_df = towers_df.withColumn("entry_id", monotonically_increasing_id())
    return conform_to_schema(towers_df, schemas.ARCHIVE_TABLES["tower_inventory"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per line, with columns ``file_name``, ``line_text`` and ``is_header``.

    Large files are still read in parallel splits; the header is the first line of the split at offset 0.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("offset"),
    )
    headers_df = (
        lines_df.withColumn("position", monotonically_increasing_id())
        .filter(col("offset") == 0)
        .groupBy("file_name")
        .agg(min_by("line_text", "position").alias("header"))
    )
    return lookup_join(lines_df, headers_df, ["file_name"]).select(
        "file_name", "line_text", (col("line_text") == col("header")).alias("is_header")
    )


def parse_headed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into typed rows, resolving columns from each file's own header.

    Spark's CSV reader assumes one column order for all files; here the order may vary by file.
    Header names are trimmed, unknown columns and extra fields are ignored, and empty, missing or
    malformed fields become null. A file without a header yields no rows.
    """
    headers_df = (
        lines_df.filter("is_header")
        .groupBy("file_name")
        .agg(F.min("line_text").alias("line_text"))
    )
    header_names = transform(
        "fields", lambda name: regexp_replace(name, r"(?U)\A[\s\uFEFF]+|\s+\z", "")
    )
    column_indexes_df = (
        _with_fields(headers_df)
        .withColumn("names", header_names)
        .select(
            "file_name",
            *(_find_header_index(name).alias(f"{name}_at") for name in schema.names),
        )
    )
    fields_df = _with_fields(
        lookup_join(
            lines_df.filter(~col("is_header")),
            column_indexes_df,
            ["file_name"],
            "inner",
        )
    )
    return fields_df.select(
        *(
            _cast_field(get("fields", col(f"{column.name}_at")), column.dataType).alias(
                column.name
            )
            for column in schema
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each CSV line into a ``fields`` array column.

    ``from_csv`` needs the field count up front and incurs an exception for every line with a different count.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    line = col("line_text")
    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD)), unquote
    )
    return with_column_evaluated_once(
        lines_df,
        "fields",
        when(line.contains('"'), parsed_fields).otherwise(split(line, ",")),
    )


def _find_header_index(name: str) -> Column:
    candidate_names = dict.fromkeys([HEADER_ALIASES.get(name, name), name])
    positions = (
        nullif(array_position("names", candidate), lit(0))
        for candidate in candidate_names
    )
    return (coalesce(*positions) - 1).cast("int")


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == schemas.DOUBLE:
        # A plain cast would also accept Java literals such as "30d" and "0x1p3".
        return finite_or_null(
            when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))
        )
    return nullif(text, lit("")).try_cast(data_type)
