"""Row-level DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, struct
from pyspark.sql.types import StructType

from mastwatch.functions.values import explode_records


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null."""
    template = "if(abs(`{0}`) < double('inf'), `{0}`, null) AS `{0}`"
    return df.selectExpr(
        *(
            (template if dtype == "double" else "`{0}`").format(name)
            for name, dtype in df.dtypes
        )
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, such as parsed JSON, evaluating it only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does not
    inline through a generator, so the expression is wrapped in a one-element array and exploded.
    """
    return df.select("*", explode(array(expression)).alias(name))


def share_via_shuffle(df: DataFrame) -> DataFrame:
    """Insert a shuffle so that the input is read and computed once across all branches of a query plan.

    Streams cannot be cached, but Spark reuses identical exchanges. Each row is packed into a single value so that
    predicate pushdown and column pruning cannot make the exchange differ between branches. Rows should be narrow
    and mostly distinct, since they are hash-partitioned on their full contents.
    """
    return (
        df.select(array(struct("*")).alias("row"))
        .repartition("row")
        .select(inline("row"))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    columns = (
        f"`{name}`" if name in existing_columns else f"null AS `{name}`"
        for name in schema.names
    )
    return df.selectExpr(*columns).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognises as empty and can prune from joins and unions."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal records without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_records(records))


def collect_distinct_values(df: DataFrame, column: Column | str) -> list[Any]:
    """Collect the distinct values of a low-cardinality column, such as the hours in a micro-batch."""
    return [value for (value,) in df.select(column).distinct().collect()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
