WITH judged AS (
    SELECT signal_limit, drop_limit_pct, latency_limit, is_anomaly,
        (signal_strength < signal_limit OR call_drop_rate > drop_limit_pct / 100 OR latency_ms > latency_limit)
            IS TRUE AS flagged
    FROM (
        FROM unnest([-100, -95, -90, -85]) s(signal_limit), unnest([3, 5, 8, 10]) d(drop_limit_pct),
            unnest([150, 200, 250]) l(latency_limit)
    )
    LEFT JOIN (SELECT DISTINCT * FROM valid_readings) ON true
)
SELECT signal_limit, drop_limit_pct, latency_limit,
    count(*) FILTER (flagged AND is_anomaly) AS hits,
    count(*) FILTER (flagged AND NOT is_anomaly) AS false_alarms,
    count(*) FILTER (NOT flagged AND is_anomaly) AS misses,
    count(*) FILTER (NOT flagged AND NOT is_anomaly) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS alert_precision,
    hits / nullif(hits + misses, 0) AS alert_recall
FROM judged
GROUP BY signal_limit, drop_limit_pct, latency_limit
