SELECT area, count(*) AS total_towers,
    count(*) FILTER (radio = 'LTE') AS lte_count,
    count(*) FILTER (radio = 'UMTS') AS umts_count,
    count(*) FILTER (radio = 'GSM') AS gsm_count,
    ((20000 * lte_count + total_towers) // (2 * total_towers)) / 100 AS lte_coverage_pct,
    if(lte_coverage_pct >= 70, 'LOW', if(lte_coverage_pct >= 40, 'MEDIUM', 'HIGH')) AS risk_level,
    round(100 - lte_coverage_pct, 2) AS risk_score
FROM tower_inventory
GROUP BY area
