WITH readings AS (
    SELECT DISTINCT reading_id, tower_id, event_date, hour_start, connected_users, alerting
    FROM valid_readings
    WHERE tower_id IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400000000
), hours AS (
    SELECT tower_id, event_date, hour_start, sum(connected_users) / count(*) AS users,
        max(connected_users) AS peak_users, avg(alerting::INTEGER) AS alert_share
    FROM readings
    GROUP BY ALL
)
SELECT tower_id, event_date, hour_start AS busy_hour, users AS busy_users, peak_users,
    alert_share AS busy_alert_share, avg(users) OVER (PARTITION BY tower_id, event_date) AS usual_users,
    800 - peak_users AS headroom_users
FROM hours
QUALIFY row_number() OVER (PARTITION BY tower_id, event_date ORDER BY users DESC, hour_start DESC) = 1
