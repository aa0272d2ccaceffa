"""Tower inventory plans: cleaning, maintenance, data marts and reconciliation against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.analytics import inventory, marts, registry
from mastwatch.jobs.marts import build_marts, read_mart, run_batch_layer
from mastwatch.jobs.towers import clean_registry, merge_registry, refresh_from_lines
from mastwatch.plans.replay import Replay
from mastwatch.sources.archive import read_table
from mastwatch.sources.csv_files import RegistryExport, csv_table


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the archived registry export and return the resulting tower inventory."""
    run = Replay(spark, data_dir)
    clean_registry(spark, _export_registry(run), run.path("towers"))
    return csv_table(spark, run.path("towers")).read()


def registry_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly refresh on the archived CSV files and return the resulting tower inventory."""
    inventory_path = Replay(spark, data_dir).path("towers")
    lines = read_table(spark, data_dir, "registry_lines").withColumn(
        "is_header", col("line_no") == 1
    )
    refresh_from_lines(lines, inventory_path)
    return csv_table(spark, inventory_path).read()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows remaining after each cleaning rule."""
    return registry.cleaning_report(_read_cell_registry(spark, data_dir))


def operator_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count towers and radio types per operator in the cleaned registry."""
    return registry.count_towers_by_operator(
        registry.clean_towers(_read_cell_registry(spark, data_dir))
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each cell's radio, position and range, with validity periods."""
    return registry.build_cell_history(_read_cell_registry(spark, data_dir))


def health_scores_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that scores each tower in the inventory by its radio technology."""
    return _build_and_read_mart(spark, data_dir, "health_scores")


def operator_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that ranks operators by their share of LTE towers."""
    return _build_and_read_mart(spark, data_dir, "operator_performance")


def regional_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that rates each area by its share of non-LTE towers."""
    return _build_and_read_mart(spark, data_dir, "regional_risk")


def batch_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry, build and export the three marts, and summarize the exports."""
    run = Replay(spark, data_dir)
    return run_batch_layer(
        spark, _export_registry(run), run.path("warehouse"), run.path("serving")
    )


def risk_versus_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert rates by risk level to check whether high-risk areas alert more often."""
    return marts.compute_alert_rate_by_risk(
        _read_inventory(spark, data_dir), read_table(spark, data_dir, "tower_readings")
    )


def lte_upgrade_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank at-risk areas by the fewest LTE upgrades needed to lower their risk by one level."""
    return marts.prioritize_lte_upgrades(_read_inventory(spark, data_dir))


def readings_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its tower's inventory attributes."""
    readings = read_table(spark, data_dir, "tower_readings")
    return inventory.enrich_with_inventory(readings, _read_inventory(spark, data_dir))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers with no readings, senders missing from the inventory, and reused cell IDs."""
    return inventory.reconcile_inventory(
        _read_inventory(spark, data_dir), read_table(spark, data_dir, "tower_readings")
    )


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the registry export would apply to the tower inventory."""
    return inventory.compute_pending_changes(
        inventory.get_current_towers(_read_inventory(spark, data_dir)),
        _read_cell_registry(spark, data_dir),
    )


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry export into the tower inventory and return the updated table."""
    inventory_table = Replay(spark, data_dir).table("towers")
    inventory_table.replace(
        inventory.get_current_towers(_read_inventory(spark, data_dir))
    )
    merge_registry(_read_cell_registry(spark, data_dir), inventory_table.path)
    return inventory_table.read()


def _read_cell_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_registry")


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tower_inventory")


def _export_registry(run: Replay) -> RegistryExport:
    """Convert the archived Parquet registry to CSV, the delivery format that the jobs expect."""
    return RegistryExport.write(
        _read_cell_registry(run.spark, run.data_dir), run.path("export")
    )


def _build_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = Replay(spark, data_dir)
    csv_table(spark, run.path("towers")).replace(_read_inventory(spark, data_dir))
    build_marts(spark, run.path("towers"), run.path("warehouse"), [name])
    return read_mart(spark, run.path("warehouse"), name)
