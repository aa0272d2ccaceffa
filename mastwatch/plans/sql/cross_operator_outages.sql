WITH affected AS (
    SELECT area, window_start, operator, tower_id,
        count(DISTINCT tower_id) OVER (PARTITION BY area, window_start, operator) AS own_towers
    FROM valid_readings
    WHERE degraded AND tower_id IS NOT NULL AND area IS NOT NULL AND event_time IS NOT NULL
)
SELECT area, window_start, count(DISTINCT tower_id) AS affected_towers, count(DISTINCT operator) AS operators_hit,
    count(DISTINCT operator) FILTER (own_towers >= 3) AS operators_out,
    CASE operators_out WHEN 0 THEN 'scattered' WHEN 1 THEN 'single' ELSE 'shared' END AS outage_kind
FROM affected
GROUP BY area, window_start
HAVING affected_towers >= 3
