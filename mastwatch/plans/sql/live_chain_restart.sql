WITH counts AS (
    SELECT count(*) AS valid_events,
        (SELECT count(*) FROM decoded_messages WHERE NOT valid) AS dead_letter,
        count(tower_id) AS event_table,
        count(alert_type) AS tower_alerts,
        (SELECT count(*) FROM live_outages) AS regional_outages,
        count(alert_type) FILTER (lat <> 0 AND lon <> 0) AS enriched_feed
    FROM valid_messages
)
UNPIVOT (SELECT *, tower_alerts + regional_outages AS realtime_alerts FROM counts)
ON COLUMNS(*) INTO NAME output_name VALUE row_count
