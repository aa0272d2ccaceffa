WITH outages AS (
    SELECT area, operator, window_start, affected_towers, sum(users)::BIGINT AS affected_users
    FROM outage_towers
    GROUP BY ALL
), reporting AS (
    SELECT area, operator, window_start, count(DISTINCT tower_id) AS reporting_towers FROM valid_readings GROUP BY ALL
)
SELECT o.*, reporting_towers, affected_towers / reporting_towers AS affected_share,
    (SELECT count(DISTINCT tower_id) FROM tower_inventory i WHERE i.area = o.area AND i.operator = o.operator)
        AS listed_towers
FROM outages o
JOIN reporting USING (area, operator, window_start)
