SELECT operator, count(*) AS towers,
    avg(25 + 25 * coalesce(list_position(['GSM', 'UMTS', 'LTE'], radio), 0)) AS avg_health_score
FROM tower_inventory
GROUP BY operator
