"""Cleaning of the crowd-sourced cell registry into a tower list."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    shiftright,
    sort_array,
    when,
)

from mastwatch import schemas
from mastwatch.functions.geo import has_coordinates
from mastwatch.functions.towers import (
    COUNTRY_CODE,
    OPERATOR_NAMES,
    UNASSIGNED_NETS,
    operator_name,
)
from mastwatch.functions.values import explode_records
from mastwatch.operators.columns import nullify_non_finite, filter_not_null
from mastwatch.operators.keyed import latest_per_key
from mastwatch.operators.ordered import (
    with_running_aggregates,
    find_consecutive_runs,
    total,
)
from mastwatch.operators.skew import hot_key_condition

CELL_KEY = ("mcc", "net", "area", "cell")
RECORD_VERSION_ORDER = ("updated", "record_id")

# To limit skew, a hot cell's history is sorted in buckets of 2 ** _BUCKET_BITS seconds.
_BUCKET_BITS = 16


def cleaning_rules() -> dict[str, Column]:
    """Return the predicates a registry row must satisfy to enter the tower list, in reporting order."""
    return {
        "known_operator": col("net").isin(*OPERATOR_NAMES),
        "has_coordinates": has_coordinates(),
        "positive_range": col("range_m") > 0,
    }


def filter_valid_cells(cells: DataFrame) -> DataFrame:
    """Return the registry rows that pass every cleaning rule, with ``tower_id`` and ``operator`` added."""
    for rule in cleaning_rules().values():
        cells = cells.filter(rule)
    return _with_tower_id_and_operator(cells)


def clean_towers(cells: DataFrame) -> DataFrame:
    """Build the tower list for known operators, keeping duplicates and all versions of a cell."""
    return filter_valid_cells(cells).select(*schemas.TOWER_LIST.names)


def build_monthly_tower_list(
    cells: DataFrame, country: int = COUNTRY_CODE
) -> DataFrame:
    """Build the monthly list of the country's cells that have coordinates, including those of unknown operators."""
    is_assigned = col("net").isNull() | ~col("net").isin(*UNASSIGNED_NETS)
    country_cells = filter_not_null(nullify_non_finite(cells), "lat", "lon").filter(
        (col("mcc") == country) & is_assigned
    )
    return _with_tower_id_and_operator(country_cells).select(
        "tower_id", "operator", "radio", "lat", "lon", "area"
    )


def stage_row_count_aggs() -> list[Column]:
    """Return aggregates counting the rows loaded and the rows remaining after each cleaning rule."""
    stages = {"loaded": lit(True)} | cleaning_rules()
    cumulative_rules = accumulate(stages.values(), Column.__and__)
    return [
        count_if(rule).alias(stage) for stage, rule in zip(stages, cumulative_rules)
    ]


def cleaning_report(cells: DataFrame) -> DataFrame:
    """Report the rows remaining and removed after each cleaning rule, counted in a single pass."""
    counts = cells.agg(*stage_row_count_aggs())
    stage_names = counts.columns
    return counts.select(
        explode_records(
            {
                "stage_no": index,
                "stage": stage,
                "rows_left": col(stage),
                "rows_removed": col(stage_names[max(index - 1, 0)]) - col(stage),
            }
            for index, stage in enumerate(stage_names)
        )
    )


def count_towers_by_operator(towers: DataFrame) -> DataFrame:
    """Count towers and list radio types per operator, sorted by descending tower count."""
    return (
        filter_not_null(towers, "operator")
        .groupBy("operator", "radio")
        .count()
        .groupBy("operator")
        .agg(
            F.sum("count").alias("towers"),
            array_join(sort_array(collect_list("radio")), ",").alias("radio_types"),
        )
        .orderBy(desc("towers"), "operator")
    )


def build_cell_history(cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's radio, position and range, with a validity period per version."""
    tracked_columns = ("radio", "lat", "lon", "range_m")
    records = nullify_non_finite(
        filter_not_null(cells, *CELL_KEY, "updated").select(
            *CELL_KEY, *RECORD_VERSION_ORDER, *tracked_columns
        )
    )
    updates = latest_per_key(records, [*CELL_KEY, "updated"], ["record_id"])
    is_hot = hot_key_condition(CELL_KEY, records)

    def time_bucket(time_column: str) -> Column:
        return when(is_hot, shiftright(time_column, _BUCKET_BITS))

    versions = find_consecutive_runs(
        updates, CELL_KEY, ["updated"], time_bucket("updated"), tracked_columns
    )
    return with_running_aggregates(
        versions,
        CELL_KEY,
        [time_bucket("first"), col("first")],
        {"version_no": total(lit(1))},
    ).select(
        *CELL_KEY,
        col("version_no").cast("int"),
        *tracked_columns,
        col("first").alias("valid_from"),
        col("next.first").alias("valid_to"),
    )


def _with_tower_id_and_operator(cells: DataFrame) -> DataFrame:
    return cells.withColumns({"tower_id": col("cell"), "operator": operator_name()})
