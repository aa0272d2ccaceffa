SELECT tower_id, event_date, count(*) AS readings, count(*) FILTER (alerting) AS alerts,
    avg(signal_strength) AS avg_signal, min(signal_strength) AS min_signal, avg(latency_ms) AS avg_latency_ms,
    max(connected_users) AS max_users,
    sum(call_drop_rate * connected_users) FILTER (call_drop_rate BETWEEN 0 AND 1)
        / nullif(sum(connected_users) FILTER (call_drop_rate BETWEEN 0 AND 1), 0) AS weighted_drop_rate,
    (count(DISTINCT window_start) - count(DISTINCT window_start) FILTER (alerting))
        / count(DISTINCT window_start) AS calm_share
FROM (SELECT DISTINCT * FROM valid_readings WHERE tower_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY tower_id, event_date
