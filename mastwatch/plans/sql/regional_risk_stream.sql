WITH cells AS (
    SELECT * FROM cell_registry
    WHERE mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mcc, net, area, cell ORDER BY updated DESC NULLS LAST, record_id DESC) = 1
)
SELECT area, count(*) AS total_towers, count(*) FILTER (radio = 'LTE') AS lte_count,
    ((20000 * lte_count + total_towers) // (2 * total_towers)) / 100 AS lte_coverage_pct,
    if(lte_coverage_pct >= 70, 'LOW', if(lte_coverage_pct >= 40, 'MEDIUM', 'HIGH')) AS risk_level,
    round(100 - lte_coverage_pct, 2) AS risk_score
FROM cells
WHERE net BETWEEN 1 AND 4 AND isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0 AND range_m > 0
GROUP BY area
