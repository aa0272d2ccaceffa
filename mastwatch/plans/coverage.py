"""Coverage and redundancy reports based on the tower inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import coverage
from mastwatch.sources.archive import read_table


def fallback_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tower's nearest same-operator neighbours that could take over its users."""
    return coverage.find_fallback_neighbours(_read_inventory(spark, data_dir))


def lte_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-LTE tower with the same-operator LTE towers covering it; no match indicates a gap."""
    return coverage.find_lte_gaps(_read_inventory(spark, data_dir))


def coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each operator's coverage islands: connected components of towers in range of one another."""
    return coverage.coverage_islands(_read_inventory(spark, data_dir))


def hops_to_lte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of handovers from each tower to LTE service."""
    return coverage.hops_to_lte(_read_inventory(spark, data_dir))


def upgrade_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three LTE upgrade sites per area and operator that cover the most non-LTE towers."""
    return coverage.select_upgrade_sites(_read_inventory(spark, data_dir))


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tower_inventory")
