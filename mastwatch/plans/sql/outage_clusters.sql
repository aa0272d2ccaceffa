WITH RECURSIVE affected AS (
    SELECT DISTINCT window_start, tower_id FROM valid_readings WHERE degraded AND event_time IS NOT NULL
), links AS (
    SELECT a.window_start, d.one, d.other
    FROM tower_distances d
    JOIN affected a ON a.tower_id = d.one
    JOIN affected b ON b.tower_id = d.other AND b.window_start = a.window_start
    WHERE d.distance_m <= 1500
), connected AS (
    SELECT * FROM links
    UNION
    SELECT c.window_start, c.one, l.other
    FROM connected c
    JOIN links l ON l.window_start = c.window_start AND l.one = c.other
)
SELECT window_start, one AS tower_id, min(other) AS cluster_id, count(*) AS cluster_towers
FROM connected
GROUP BY window_start, one
HAVING cluster_towers >= 3
