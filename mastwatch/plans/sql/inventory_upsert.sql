WITH listed AS (
    SELECT tower_id, radio, operator, net, lat, lon, range_m, area FROM current_towers
), incoming AS (
    SELECT * EXCLUDE (newest) FROM clean_cells WHERE newest
)
SELECT *, 'kept' AS outcome FROM listed ANTI JOIN incoming USING (tower_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN listed USING (tower_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM listed)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM listed) SEMI JOIN listed USING (tower_id)
