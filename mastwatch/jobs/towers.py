"""Jobs that maintain the tower list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from mastwatch import schemas
from mastwatch.analytics.inventory import get_current_towers, upsert_towers
from mastwatch.analytics.registry import (
    clean_towers,
    build_monthly_tower_list,
    stage_row_count_aggs,
)
from mastwatch.sources import storage
from mastwatch.sources.csv_files import (
    RegistryExport,
    csv_table,
    parse_headed_lines,
    read_lines,
    read_tower_list,
)
from mastwatch.sources.tables import open_table

log = logging.getLogger(__name__)


def clean_registry(
    spark: SparkSession, export: RegistryExport, tower_list_path: str
) -> dict[str, int]:
    """Overwrite the tower list with a cleaned headerless export. Returns the row count after each cleaning rule."""
    observation = Observation()
    csv_table(spark, tower_list_path).replace(
        clean_towers(export.read(spark).observe(observation, *stage_row_count_aggs()))
    )
    row_counts = observation.get
    log.info(
        "Cleaned %s into %s; rows left after each rule: %s",
        export.path,
        tower_list_path,
        row_counts,
    )
    return row_counts


def refresh_from_files(
    spark: SparkSession, export_path: str, tower_list_path: str
) -> int | None:
    """Overwrite the tower list from the monthly CSV files. If there are none, keep the existing list and return None."""
    if not storage.has_files(spark, export_path):
        log.warning(
            "No registry export at %s; the tower list stays as it is", export_path
        )
        return None
    return refresh_from_lines(read_lines(spark, export_path), tower_list_path)


def refresh_from_lines(lines: DataFrame, tower_list_path: str) -> int:
    """Overwrite the tower list from the lines of CSV files with headers. Returns the number of rows written."""
    tower_list = csv_table(lines.sparkSession, tower_list_path)
    tower_list.replace(
        build_monthly_tower_list(parse_headed_lines(lines, schemas.REGISTRY_EXPORT))
    )
    row_count = tower_list.read().count()
    log.info("The tower list at %s now has %d rows", tower_list_path, row_count)
    return row_count


def merge_registry(cells: DataFrame, tower_list_path: str) -> None:
    """Upsert registry rows into the stored tower list in a single commit, leaving one row per tower.

    No tower is deleted. The ``outcome`` column records how this merge affected each row.
    """
    spark = cells.sparkSession
    current_towers = get_current_towers(read_tower_list(spark, tower_list_path))
    open_table(spark, tower_list_path).replace(upsert_towers(current_towers, cells))


def merge_export(
    spark: SparkSession, export: RegistryExport, tower_list_path: str
) -> None:
    """Upsert a headerless export into the stored tower list. Timestamp ties within a file go to the last line."""
    cells = export.read(spark)
    merge_registry(
        cells.withColumn("record_id", monotonically_increasing_id()), tower_list_path
    )
