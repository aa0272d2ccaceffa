WITH spread AS (
    SELECT *, unnest([2, 16, 128]) AS cells_per_degree
    FROM valid_readings
    WHERE lat <> 0 AND abs(lat) <= 90 AND lon <> 0 AND abs(lon) <= 180
)
SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
    floor(lon * cells_per_degree)::INTEGER AS cell_x, count(*) AS readings, count(*) FILTER (alerting) AS alerts,
    alerts / readings AS alert_share, count(DISTINCT tower_id) FILTER (alerting) AS towers
FROM spread
GROUP BY 1, 2, 3
HAVING alerts > 0
