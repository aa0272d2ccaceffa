"""Reconcile the tower inventory with the readings feed and with newer registry exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from mastwatch import schemas
from mastwatch.analytics.readings import deduplicate_readings
from mastwatch.analytics.registry import RECORD_VERSION_ORDER, filter_valid_cells
from mastwatch.functions.values import finite_or_null, matching_labels
from mastwatch.operators.columns import nullify_non_finite, filter_not_null
from mastwatch.operators.keyed import latest_per_key, lookup_join

TOWER_ATTRIBUTES = tuple(
    name for name in schemas.TOWER_LIST.names if name != "tower_id"
)


def get_current_towers(inventory: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest inventory entry per tower, with its id and the given attributes (all by default)."""
    entries = filter_not_null(inventory, "tower_id").select(
        "entry_id", "tower_id", *(attributes or TOWER_ATTRIBUTES)
    )
    return latest_per_key(nullify_non_finite(entries), ["tower_id"], ["entry_id"]).drop(
        "entry_id"
    )


def enrich_with_inventory(readings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add inventory attributes to each reading and flag mismatches with its reported operator, radio or area."""
    attributes = ("operator", "radio", "lat", "lon", "area", "range_m")
    compared_attributes = struct("operator", "radio", "area")
    reported = readings.select(
        "reading_id",
        "tower_id",
        "event_time",
        "signal_strength",
        compared_attributes.alias("own_description"),
    )
    towers = get_current_towers(inventory, *attributes).withColumn("entry", lit(True))
    is_listed = col("entry").isNotNull()
    return lookup_join(reported, towers, ["tower_id"]).select(
        "reading_id",
        "tower_id",
        "event_time",
        finite_or_null("signal_strength").alias("signal_strength"),
        is_listed.alias("listed"),
        *attributes,
        (is_listed & ~compared_attributes.eqNullSafe(col("own_description"))).alias(
            "differs"
        ),
    )


def reconcile_inventory(inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Report whether each tower id is in the inventory, has readings, and is shared by multiple towers."""
    inventory_stats = (
        filter_not_null(inventory, "tower_id")
        .groupBy("tower_id")
        .agg(
            count("*").alias("entries"),
            count_distinct(struct("operator", "area")).alias("identities"),
        )
    )
    reading_stats = (
        deduplicate_readings(
            filter_not_null(readings, "tower_id"), "tower_id", "received_at"
        )
        .groupBy("tower_id")
        .agg(
            count("*").alias("readings"), F.max("received_at").alias("last_received_at")
        )
    )
    status = (
        when(col("entries") == 0, "unlisted")
        .when(col("readings") == 0, "silent")
        .otherwise("reporting")
    )
    return (
        inventory_stats.join(reading_stats, "tower_id", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_pending_changes(towers: DataFrame, cells: DataFrame) -> DataFrame:
    """Diff a registry export against a deduplicated tower list, returning one row per tower and change type."""
    is_matched = col("old").isNotNull() & col("new").isNotNull()
    change_conditions = {
        "added": col("old").isNull(),
        "removed": col("new").isNull(),
        "radio": is_matched & _attribute_changed("radio"),
        "reassigned": is_matched
        & (_attribute_changed("net") | _attribute_changed("area")),
        "moved": is_matched & (_attribute_changed("lat") | _attribute_changed("lon")),
        "range": is_matched & _attribute_changed("range_m"),
    }
    return _join_old_and_new(towers, cells).select(
        "tower_id",
        explode(matching_labels(change_conditions)).alias("change_type"),
        col("old.radio").alias("old_radio"),
        col("new.radio").alias("new_radio"),
    )


def upsert_towers(towers: DataFrame, cells: DataFrame) -> DataFrame:
    """Upsert a registry export into a deduplicated tower list and record each tower's ``outcome``."""
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged = _join_old_and_new(towers, cells).withColumn("merged", coalesce(new, old))
    return merged.select("tower_id", "merged.*", outcome.alias("outcome"))


def _join_old_and_new(towers: DataFrame, cells: DataFrame) -> DataFrame:
    attributes = struct(*TOWER_ATTRIBUTES)
    records = filter_valid_cells(filter_not_null(cells, "cell")).select(
        "tower_id", *RECORD_VERSION_ORDER, attributes.alias("new")
    )
    incoming = latest_per_key(records, ["tower_id"], RECORD_VERSION_ORDER)
    return towers.select("tower_id", attributes.alias("old")).join(
        incoming, "tower_id", "full"
    )


def _attribute_changed(name: str) -> Column:
    return ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
