"""Maintenance jobs for the event table and other tables that streaming jobs append to."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from mastwatch import schemas
from mastwatch.analytics.messages import route_messages
from mastwatch.functions.rules import RULES, Rules
from mastwatch.operators.shares import repartition_and_deduplicate, count_rows_per_group
from mastwatch.sources.tables import Table
from mastwatch.streaming.landing import STORED_EVENT_SCHEMA, to_stored_events
from mastwatch.streaming.runner import kept


def compact_events(
    event_table: Table, dates: Collection[date | None] | None = None
) -> None:
    """Compact and deduplicate the event table, or only the given date partitions.

    The rewrite is one atomic commit, so an interrupted run changes nothing and concurrent appends are safe.
    """
    partition_key = event_table.partition_by or lit(True)
    event_table.rewrite(
        lambda df: repartition_and_deduplicate(
            df, partition_key, count_rows_per_group(df, partition_key)
        ),
        dates,
    )


def compact_files(table: Table) -> None:
    """Compact the small files of an append-only table, keeping every row."""
    table.rewrite(table.rebalanced)


def validate_and_merge_messages(
    messages_df: DataFrame,
    event_table: Table,
    dead_letter_table: Table,
    rules: Rules = RULES,
    replayed: bool = False,
) -> None:
    """Merge messages that pass ``rules`` and have a tower ID into the event table, keyed on message ID.

    The rejected messages overwrite ``dead_letter_table``. Events are committed first and existing IDs are
    skipped, so the job is safe to rerun after a failure at any point.
    """
    is_valid = (col("route") == "valid") & col("tower_id").isNotNull()
    event_table.create(STORED_EVENT_SCHEMA)
    with kept(
        route_messages(messages_df, rules).withColumn(
            "payload", when(~is_valid, col("payload"))
        )
    ) as routed_df:
        valid_df = to_stored_events(routed_df.filter(is_valid), replayed)
        # Filtering the stored IDs with a semi join first lets Spark scan a large table without shuffling it.
        existing_ids_df = (
            event_table.read()
            .select("message_id")
            .join(valid_df, "message_id", "left_semi")
        )
        event_table.append(valid_df.join(existing_ids_df, "message_id", "left_anti"))
        rejected_df = routed_df.filter(~is_valid).replace(
            "valid", "incomplete", "route"
        )
        dead_letter_table.replace(rejected_df.select(*schemas.DEAD_LETTER.names))


def replay_dead_letters(
    event_table: Table, dead_letter_table: Table, rules: Rules
) -> None:
    """Revalidate the stored dead letters against new rules and move those that pass to the event table."""
    validate_and_merge_messages(
        dead_letter_table.read(), event_table, dead_letter_table, rules, replayed=True
    )
