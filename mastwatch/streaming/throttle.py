"""Throttle notifications to at most one per cooldown for each key (tower and alert type).

Each notification depends on the previous one, but a key's alerts are never scanned sequentially in a single
task. Instead, every alert points to the first alert at least one cooldown later, and a time-sliced sort computes
all of these pointers at once. The notifications are the pointer chain starting at the first eligible alert. The
chain is resolved by pointer doubling, so an alert flood with n notifications takes O(log n) joins, and each key
takes part in only as many joins as its own chain needs.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lead,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, MINUTE, to_micros, period_number
from mastwatch.functions.values import floor_div
from mastwatch.operators.columns import (
    filter_not_null,
    union_by_name,
    collect_distinct_values,
)
from mastwatch.operators.keyed import lookup_join
from mastwatch.operators.ordered import (
    TIME_SLICE,
    minimum,
    with_running_aggregates,
    total,
)
from mastwatch.operators.skew import hot_key_condition
from mastwatch.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.storage import ScratchSpace
from mastwatch.sources.tables import KeyedTable, Table
from mastwatch.streaming.clock import (
    MaxTimeTracker,
    default_late_counts_table,
    read_end_markers,
    start_final_run,
)
from mastwatch.streaming.runner import kept, start

NOTIFICATION_SCHEMA = build_schema(
    reading_id=BIGINT,
    tower_id=BIGINT,
    alert_type=STRING,
    received_at=TIMESTAMP,
    held_before=BIGINT,
)

# How long a continuously running query waits for out-of-order alerts from other broker partitions.
ARRIVAL_LATENESS = MINUTE

_THROTTLE_KEYS = ["tower_id", "alert_type"]
_THROTTLE_KEY_SCHEMA = build_schema(tower_id=BIGINT, alert_type=STRING)
_ORDER = build_schema(at=BIGINT, reading_id=BIGINT)
_ALERT_SCHEMA = build_schema(_THROTTLE_KEY_SCHEMA, _ORDER, hour=BIGINT)
_COOLDOWN_STATE_SCHEMA = build_schema(
    _THROTTLE_KEY_SCHEMA, paused_until=BIGINT, held=BIGINT, seen=_ORDER
)


def start_throttle(
    readings: DataFrame,
    notifications: Table,
    options: StreamOptions,
    cooldown: timedelta = timedelta(minutes=30),
    lateness: timedelta = ARRIVAL_LATENESS,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Append throttled notifications, each with the number of alerts suppressed since the key's previous one.

    Alerts are evaluated in ``received_at`` order. Micro-batches do not guarantee that order, so alerts are
    buffered in a log. An ``availableNow`` query evaluates them once it has read all its input. A continuously
    running query evaluates those at least ``lateness`` behind the latest ``received_at``. A new alert that arrives
    after a later alert with the same key was evaluated is dropped and counted in the checkpoint's ``late_counts``.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the pause must be longer than zero")
    spark = readings.sparkSession
    alert_log = Table(spark, f"{options.checkpoint}/alerts", partition_by="hour")
    cooldown_state = KeyedTable(spark, f"{options.checkpoint}/pauses", _THROTTLE_KEYS)
    late_counts = default_late_counts_table(spark, options)
    received_tracker = MaxTimeTracker(spark, options)
    watermark_tracker = MaxTimeTracker(spark, options.stage("released"))

    def throttle_alerts(ready_alerts: DataFrame, batch_id: MicroBatchId) -> None:
        state = cooldown_state.read()
        is_late = (struct(*_ORDER.names) <= col("seen")).eqNullSafe(True)
        with ScratchSpace(spark, "throttle") as scratch:
            ready_alerts = lookup_join(
                ready_alerts, state.select(*_THROTTLE_KEYS, "seen"), _THROTTLE_KEYS
            )
            ready_alerts = scratch.stage(
                ready_alerts.select(
                    *_THROTTLE_KEYS, *_ORDER.names, is_late.alias("late")
                )
            )
            late_counts.append_if_any(
                ready_alerts.filter("late")
                .groupBy(*_THROTTLE_KEYS)
                .agg(count("*").alias("dropped")),
                batch_id,
            )
            new_notifications, state_updates = _apply_throttle(
                ready_alerts.filter("NOT late"), state, to_micros(cooldown), scratch
            )
            notifications.append(new_notifications, batch_id)
            cooldown_state.upsert(state_updates, batch_id)

    def process_batch(rows: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(_condense_batch(rows)) as condensed:
            batch_max_us, end_marker_count = condensed.agg(
                F.max("newest"), F.sum("markers")
            ).first()
            max_received_us = received_tracker.note(batch_id, batch_max_us)
            previous_watermark_us = watermark_tracker.after(batch_id.number - 1)
            lateness_cutoff_us = (
                max_received_us - to_micros(lateness) if options.interval else None
            )
            watermark_us = watermark_tracker.note(
                batch_id, max_received_us if end_marker_count else lateness_cutoff_us
            )
            alerts = filter_not_null(condensed, *_THROTTLE_KEYS).select(
                *_ALERT_SCHEMA.names
            )
            duplicates = alert_log.read(
                partitions=collect_distinct_values(alerts, "hour")
            ).join(alerts, "reading_id", "left_semi")
            with kept(alerts.join(duplicates, "reading_id", "left_anti")) as new_alerts:
                buffered_alerts = alert_log.read(
                    partitions=range(
                        previous_watermark_us // to_micros(HOUR),
                        watermark_us // to_micros(HOUR) + 1,
                    )
                )
                ready_alerts = union_by_name(
                    buffered_alerts.filter(col("at") > previous_watermark_us),
                    new_alerts,
                ).filter(col("at") <= watermark_us)
                if not cooldown_state.includes(batch_id) and ready_alerts.take(1):
                    throttle_alerts(ready_alerts, batch_id)
                # Write the log last, so a batch that fails partway treats the same alerts as new on retry.
                alert_log.append(alert_log.rebalanced(new_alerts), batch_id)

    notifications.create(NOTIFICATION_SCHEMA)
    late_counts.create(build_schema(_THROTTLE_KEY_SCHEMA, dropped=BIGINT))
    cooldown_state.create(_COOLDOWN_STATE_SCHEMA)
    alert_log.create(_ALERT_SCHEMA)
    # Healthy readings have a null alert type and only advance the watermark.
    stream = readings.select(
        "tower_id",
        when(rules.is_valid(), rules.alert_type()).alias("alert_type"),
        unix_micros("received_at").alias("at"),
        "reading_id",
        period_number("received_at", HOUR).alias("hour"),
    )
    start_query = partial(
        start,
        union_by_name(stream, read_end_markers(spark, options)),
        options,
        process_batch,
    )
    return (
        start_query()
        if options.interval
        else start_final_run(spark, options, start_query)
    )


def _condense_batch(rows: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch's alerts and collapse all other rows into one.

    Each output row includes its maximum timestamp (``newest``) and its end marker count (``markers``).
    """
    is_alert = col("tower_id").isNotNull() & col("alert_type").isNotNull()
    grouping_columns = (
        when(is_alert, col(name)).alias(name) for name in _ALERT_SCHEMA.names
    )
    return rows.groupBy(*grouping_columns).agg(
        F.max("at").alias("newest"), count("pace").alias("markers")
    )


def _apply_throttle(
    alerts: DataFrame, state: DataFrame, cooldown_us: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the notifications triggered by ``alerts`` and the updated cooldown state of their keys."""
    aggregates = (
        F.min("at").alias("first"),
        count("*").alias("all"),
        F.max(struct(*_ORDER.names)).alias("seen"),
    )
    key_stats = scratch.stage(
        alerts.groupBy(*_THROTTLE_KEYS)
        .agg(*aggregates)
        .join(state.drop("seen"), _THROTTLE_KEYS, "left")
    )
    # Each chain starts from the cooldown of the key's previous notification.
    initial_cooldowns = key_stats.select(
        *_THROTTLE_KEYS, coalesce("paused_until", "first").alias("until")
    )
    notifying_alerts = _followed(
        scratch.stage(_with_next_alert(initial_cooldowns, alerts, cooldown_us)), scratch
    )

    # The previous notification has a null "at", so it sorts first. Like the others, it counts itself in "left".
    previous_notifications = key_stats.select(
        *_THROTTLE_KEYS,
        "paused_until",
        "seen",
        (1 + zeroifnull("held") + col("all")).alias("left"),
    )
    chain = union_by_name(
        previous_notifications,
        notifying_alerts.withColumn("paused_until", col("at") + cooldown_us),
    )
    # Alerts suppressed by a cooldown = alerts remaining after its notification - alerts remaining at its end.
    key_window = Window.partitionBy(*_THROTTLE_KEYS).orderBy("at")
    remaining_after = col("left") - 1
    window_columns = {
        "held_before": lag(remaining_after).over(key_window) - col("left"),
        "seen": first("seen").over(key_window),
        "is_last": lead("at").over(key_window).isNull(),
    }
    chain_with_counts = scratch.stage(chain.withColumns(window_columns))
    new_notifications = filter_not_null(chain_with_counts, "at").select(
        "reading_id", *_THROTTLE_KEYS, timestamp_micros("at"), "held_before"
    )
    state_updates = chain_with_counts.filter("is_last").select(
        *_THROTTLE_KEYS, "paused_until", remaining_after, "seen"
    )
    return new_notifications.toDF(*NOTIFICATION_SCHEMA.names), state_updates.toDF(
        *_COOLDOWN_STATE_SCHEMA.names
    )


def _with_next_alert(
    initial_cooldowns: DataFrame, alerts: DataFrame, cooldown_us: int
) -> DataFrame:
    """Link each candidate cooldown to the ``next`` alert at or after its end, dropping those that have none.

    A cooldown can start at any alert timestamp (``at``). ``left`` is the number of alerts remaining when it ends.
    Rows from ``initial_cooldowns`` have already started and are flagged as ``sent``.
    """
    alerts_by_time = alerts.groupBy(*_THROTTLE_KEYS, "at").agg(
        F.min("reading_id").alias("reading_id"), count("*").alias("alerts")
    )
    # Each timestamp appears twice in the sort: at its own time, and at the end of the cooldown it would start.
    timeline = union_by_name(
        alerts_by_time.withColumn(
            "until", explode(array("at", col("at") + cooldown_us))
        ),
        initial_cooldowns,
    )
    is_alert = col("until").eqNullSafe(col("at"))
    descending_time = -col("until")
    sort_keys = [
        when(
            hot_key_condition(_THROTTLE_KEYS, alerts),
            floor_div(descending_time, to_micros(TIME_SLICE)),
        ),
        descending_time,
    ]
    alert_order = when(is_alert, struct(*_ORDER.names))
    alert_count = when(is_alert, col("alerts"))
    cooldowns = with_running_aggregates(
        timeline,
        _THROTTLE_KEYS,
        sort_keys,
        {"next": minimum(alert_order), "left": total(alert_count)},
    ).filter(~is_alert)
    return filter_not_null(cooldowns, "next").select(
        *_THROTTLE_KEYS, "at", "next", "left", col("at").isNull().alias("sent")
    )


def _followed(pointers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the alerts reachable from the ``sent`` rows by following pointers from ``at`` to ``next``.

    Each iteration advances the first n notifications (both endpoints of the ``sent`` pointers) by n steps and
    doubles the length of all remaining pointers. Pointers that go past their key's last alert are dropped.
    """
    is_sent, pointer_dfs = col("sent"), [pointers]
    join_times = when(is_sent, array("at", "next.at")).otherwise(array("next.at"))
    source_time = when(is_sent, col("stop")).otherwise(col("at"))
    while (
        next_hops := pointers.filter(~is_sent).select(
            *_THROTTLE_KEYS, col("at").alias("stop"), "next", "left"
        )
    ).take(1):
        first_hops = pointers.select(
            *_THROTTLE_KEYS, "at", "sent", explode(join_times).alias("stop")
        )
        # Force a sort-merge join: staged pointers compress so well that Spark would broadcast far above its threshold.
        joined = first_hops.join(next_hops.hint("merge"), [*_THROTTLE_KEYS, "stop"])
        pointers = scratch.stage(joined.withColumn("at", source_time).drop("stop"))
        pointer_dfs.append(pointers)
    return (
        union_by_name(*pointer_dfs)
        .filter(is_sent)
        .select(*_THROTTLE_KEYS, "next.*", "left")
    )
