WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY tower_id, alert_type ORDER BY received_at, reading_id) AS place
    FROM (
        SELECT DISTINCT reading_id, tower_id, alert_type, received_at
        FROM valid_readings
        WHERE alerting AND tower_id IS NOT NULL
    )
), notified AS (
    SELECT *, 0::BIGINT AS held_before FROM alerts WHERE place = 1
    UNION ALL
    SELECT a.*, a.place - n.place - 1
    FROM notified n
    JOIN alerts a
        ON a.tower_id = n.tower_id AND a.alert_type = n.alert_type AND a.received_at >= n.received_at + INTERVAL 30 MINUTE
    QUALIFY a.place = min(a.place) OVER (PARTITION BY a.tower_id, a.alert_type)
)
SELECT * EXCLUDE (place) FROM notified
