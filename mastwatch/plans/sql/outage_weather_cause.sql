WITH towers AS (
    SELECT t.area, t.operator, t.window_start, w.weather_impact
    FROM outage_towers t
    LEFT JOIN graded_observations w
        ON w.tower_id = t.tower_id
        AND w.fetched_at >= t.window_start - INTERVAL 110 MINUTE
        AND w.fetched_at < t.window_start + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY t.area, t.operator, t.window_start, t.tower_id ORDER BY w.fetched_at DESC, w.observation_id DESC
    ) = 1
)
SELECT area, operator, window_start, count(*) AS affected_towers, count(weather_impact) AS observed_towers,
    count(*) FILTER (weather_impact <> 'LOW') AS weather_towers,
    CASE
        WHEN observed_towers = 0 THEN 'UNKNOWN'
        WHEN weather_towers > observed_towers / 2 THEN 'WEATHER'
        ELSE 'TECHNICAL'
    END AS cause
FROM towers
GROUP BY area, operator, window_start
