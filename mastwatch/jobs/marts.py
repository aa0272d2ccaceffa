"""Jobs that build the marts and export them for the dashboard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit

from mastwatch.analytics import marts
from mastwatch.jobs.towers import clean_registry
from mastwatch.operators.columns import union_by_name
from mastwatch.sources.csv_files import RegistryExport, read_tower_list
from mastwatch.sources.external import serving_table
from mastwatch.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A mart definition: the function that builds it from the tower list, and the score column to sort by, descending."""

    build: Callable[[DataFrame], DataFrame]
    score: str


MARTS = {
    "health_scores": Mart(marts.health_scores, "health_score"),
    "operator_performance": Mart(marts.operator_performance, "lte_pct"),
    "regional_risk": Mart(marts.regional_risk, "risk_score"),
}


def build_marts(
    spark: SparkSession,
    tower_list_path: str,
    warehouse: str,
    names: Iterable[str] = tuple(MARTS),
) -> None:
    """Fully rebuild the marts in the ``warehouse`` directory, all from the same version of the tower list."""
    towers = read_tower_list(spark, tower_list_path)
    for name in names:
        Table(spark, f"{warehouse}/{name}").replace(MARTS[name].build(towers))
        log.info("Rebuilt the mart %s", name)


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a stored mart, sorted by score in descending order."""
    return Table(spark, f"{warehouse}/{name}").read().orderBy(desc(MARTS[name].score))


def export_marts(spark: SparkSession, warehouse: str, serving_location: str) -> None:
    """Overwrite each mart in the serving store, which is a directory or a ``jdbc:`` URL."""
    for name in MARTS:
        serving_table(spark, serving_location, name).replace(
            Table(spark, f"{warehouse}/{name}").read()
        )


def export_summary(spark: SparkSession, serving_location: str) -> DataFrame:
    """Return the row count and the minimum, average and maximum score of each exported mart."""
    return union_by_name(
        *(
            serving_table(spark, serving_location, name)
            .read()
            .agg(
                lit(name).alias("mart"),
                count("*").alias("row_count"),
                F.min(mart.score).alias("min_score"),
                avg(mart.score).alias("avg_score"),
                F.max(mart.score).alias("max_score"),
            )
            for name, mart in MARTS.items()
        )
    )


def run_batch_layer(
    spark: SparkSession, export: RegistryExport, warehouse: str, serving_location: str
) -> DataFrame:
    """Clean the registry, rebuild the marts and export them. Nothing is exported until all marts are built."""
    tower_list_path = f"{warehouse}/towers"
    clean_registry(spark, export, tower_list_path)
    build_marts(spark, tower_list_path, warehouse)
    export_marts(spark, warehouse, serving_location)
    return export_summary(spark, serving_location)
