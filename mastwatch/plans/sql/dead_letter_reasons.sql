WITH reasons AS (
    SELECT *, unnest(if(malformed, ['malformed'], [
        CASE
            WHEN signal_strength IS NULL THEN 'signal_missing'
            WHEN signal_strength < -120 THEN 'signal_low'
            WHEN signal_strength > 0 THEN 'signal_high'
        END,
        CASE WHEN latency_ms IS NULL THEN 'latency_missing' WHEN latency_ms <= 0 THEN 'latency_not_positive' END,
        CASE WHEN connected_users IS NULL THEN 'users_missing' WHEN connected_users < 0 THEN 'users_negative' END
    ])) AS reason
    FROM decoded_messages
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, operator, reason, count(*) AS messages,
    count(DISTINCT tower_id) AS towers, min(message_id) AS example_message_id
FROM reasons
WHERE reason IS NOT NULL
GROUP BY ALL
