WITH towers AS (
    SELECT area, tower_id, count(DISTINCT reading_id) AS readings,
        count(DISTINCT reading_id) FILTER (alerting) AS alerts, alerts / readings AS alert_share
    FROM valid_readings
    WHERE area IS NOT NULL AND tower_id IS NOT NULL
    GROUP BY area, tower_id
    HAVING readings >= 20 AND alerts > 0
)
SELECT area,
    (row_number() OVER (PARTITION BY area ORDER BY alert_share DESC, alerts DESC, tower_id))::INTEGER AS list_position,
    tower_id, readings, alerts, alert_share
FROM towers
QUALIFY list_position <= 3
