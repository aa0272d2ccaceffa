WITH versions AS (
    SELECT *, unnest(CASE
        WHEN received_at < TIMESTAMPTZ '2026-02-10 18:00:00+00' THEN [1, 2, 3]
        WHEN received_at < TIMESTAMPTZ '2026-02-11 00:00:00+00' THEN [2, 3]
        ELSE [3]
    END) AS version_no
    FROM valid_readings
    WHERE tower_id IS NOT NULL
)
SELECT version_no, operator, count(*) AS readings, count(DISTINCT tower_id) AS towers,
    avg(signal_strength) AS avg_signal, max(event_time) AS last_event_time
FROM versions
GROUP BY ALL
