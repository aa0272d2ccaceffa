WITH taken AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, received_at - INTERVAL 15 SECOND) AS batch,
        time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 10 MINUTE AS window_end
    FROM valid_messages
    WHERE event_time IS NOT NULL
), batches AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM taken
    GROUP BY batch
), judged AS (
    SELECT *, coalesce(window_end + INTERVAL 10 SECOND <= newest, false) AS late
    FROM taken JOIN batches USING (batch)
    WHERE alert_type <> 'HIGH_LATENCY'
)
SELECT area, operator, window_start, window_end,
    count(DISTINCT tower_id) FILTER (NOT late) >= 3 AS published,
    count(DISTINCT tower_id) FILTER (NOT late) AS affected_towers,
    avg(signal_strength) FILTER (NOT late) AS avg_signal,
    avg(call_drop_rate) FILTER (NOT late) AS avg_drop_rate,
    count(*) FILTER (late) AS dropped
FROM judged
GROUP BY area, operator, window_start, window_end
HAVING published OR dropped > 0
