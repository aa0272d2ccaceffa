WITH operators AS (
    SELECT operator, count(*) AS total_towers,
        count(*) FILTER (radio = 'LTE') AS lte_towers,
        count(*) FILTER (radio = 'UMTS') AS umts_towers,
        count(*) FILTER (radio = 'GSM') AS gsm_towers,
        ((20000 * lte_towers + total_towers) // (2 * total_towers)) / 100 AS lte_pct,
        ((20000 * umts_towers + total_towers) // (2 * total_towers)) / 100 AS umts_pct,
        ((20000 * gsm_towers + total_towers) // (2 * total_towers)) / 100 AS gsm_pct,
        count(DISTINCT area) AS areas_covered
    FROM tower_inventory
    GROUP BY operator
)
SELECT *, 1 + (SELECT count(*) FROM operators ahead WHERE ahead.lte_pct > o.lte_pct) AS performance_rank
FROM operators o
