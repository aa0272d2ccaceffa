"""First streaming stage: split the raw feed into valid events and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.messages import route_messages
from mastwatch.functions.rules import RULES, Rules
from mastwatch.sources.feeds import FILE_COLUMN, Feed
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.streaming.runner import kept, start


def start_validation(
    messages: DataFrame,
    valid_events: Feed,
    dead_letters: Feed,
    options: StreamOptions,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Route each message to exactly one feed. Dead letters retain their payload so they can be replayed."""

    def process_batch(routed: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(routed):
            valid_events.publish(
                routed.filter(_is_valid()).select(
                    *schemas.VALID_EVENT.names, *_get_source_columns(routed)
                ),
                batch_id,
            )
            dead_letters.publish(select_dead_letters(routed), batch_id)

    return start(routed_events(messages, rules), options, process_batch)


def routed_events(messages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Parse messages into events with a ``route`` column. Only invalid messages retain their payload."""
    routed = route_messages(messages, rules).withColumn(
        "payload", when(~_is_valid(), col("payload"))
    )
    return routed.drop("malformed", *schemas.EVENT_EXTENSIONS.names)


def select_dead_letters(routed: DataFrame) -> DataFrame:
    """Return the invalid routed events as dead-letter records."""
    return routed.filter(~_is_valid()).select(
        *schemas.DEAD_LETTER.names, *_get_source_columns(routed)
    )


def _get_source_columns(routed: DataFrame) -> set[str]:
    """Return the source file column, if present, so messages read from files keep their lineage."""
    return {FILE_COLUMN} & set(routed.columns)


def _is_valid() -> Column:
    return col("route") == "valid"
