SELECT area, operator, window_start, tower_id, max(connected_users) AS users,
    count(*) OVER (PARTITION BY area, operator, window_start) AS affected_towers
FROM valid_readings
WHERE degraded AND area IS NOT NULL AND operator IS NOT NULL AND event_time IS NOT NULL AND tower_id IS NOT NULL
GROUP BY area, operator, window_start, tower_id
QUALIFY affected_towers >= 3
