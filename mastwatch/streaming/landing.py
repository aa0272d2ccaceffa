"""Write valid events to the durable event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.messages import with_event_time
from mastwatch.functions.times import utc_date
from mastwatch.operators.columns import conform_to_schema, filter_not_null
from mastwatch.sources.external import EventStore
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import EVENT_DATE, Table
from mastwatch.streaming.runner import kept, start

STORED_EVENT_SCHEMA = schemas.build_schema(
    schemas.VALID_EVENT,
    connected_users=schemas.BIGINT,
    event_time=schemas.TIMESTAMP,
    replayed=schemas.BOOLEAN,
    event_date=schemas.DATE,
)
QUARANTINED_EVENT_SCHEMA = schemas.build_schema(
    schemas.VALID_EVENT, reason=schemas.STRING
)


def to_stored_events(events: DataFrame, replayed: bool = False) -> DataFrame:
    """Convert valid events to the event table schema, dropping those with a null ``tower_id``."""
    dated_events = with_event_time(filter_not_null(events, "tower_id")).withColumn(
        EVENT_DATE, utc_date("event_time")
    )
    return conform_to_schema(
        dated_events.withColumn("replayed", lit(replayed)), STORED_EVENT_SCHEMA
    )


def start_landing(
    events: DataFrame, table: EventStore, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    """Append each micro-batch as one commit, regardless of size. Events with no ``tower_id`` go to ``quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(batch_df):
            table.append(to_stored_events(batch_df), batch_id)
            rejected_events = batch_df.filter(col("tower_id").isNull())
            quarantine.append_if_any(
                rejected_events.withColumn("reason", lit("tower_id is missing")),
                batch_id,
            )

    table.create(STORED_EVENT_SCHEMA)
    quarantine.create(QUARANTINED_EVENT_SCHEMA)
    return start(events.select(*schemas.VALID_EVENT.names), options, process_batch)
