WITH numbered AS (
    SELECT *, epoch(window_start) - 600 * dense_rank() OVER (PARTITION BY area, operator ORDER BY window_start) AS incident
    FROM outage_towers
)
SELECT area, operator, min(window_start) AS started_at, max(window_start) + INTERVAL 10 MINUTE AS ended_at,
    count(DISTINCT window_start) AS outage_windows, max(affected_towers) AS peak_towers,
    count(DISTINCT tower_id) AS towers
FROM numbered
GROUP BY area, operator, incident
