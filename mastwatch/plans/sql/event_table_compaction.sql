WITH readings AS (
    SELECT reading_id, event_date, tower_id, connected_users, count(*) AS copies
    FROM valid_readings
    WHERE tower_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, count(DISTINCT tower_id) AS towers,
    sum(connected_users)::BIGINT AS users_total
FROM readings
GROUP BY event_date
