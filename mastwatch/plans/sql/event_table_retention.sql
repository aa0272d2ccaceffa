SELECT tower_id, hour_start,
    count(*) FILTER (received_at < TIMESTAMPTZ '2026-02-11 00:00:00+00') AS folded,
    count(*) - folded AS kept,
    count(*) FILTER (alerting) AS alerts,
    avg(signal_strength) AS avg_signal, avg(latency_ms) AS avg_latency_ms, max(connected_users)::BIGINT AS max_users
FROM valid_readings
WHERE tower_id IS NOT NULL
GROUP BY tower_id, hour_start
