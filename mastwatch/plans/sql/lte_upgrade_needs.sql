WITH trials AS (
    SELECT *, unnest(range(total_towers - lte_count + 1)) AS tried
    FROM area_risk
    WHERE area IS NOT NULL AND risk_level <> 'LOW'
), needs AS (
    SELECT area, risk_level, total_towers, lte_coverage_pct, min(tried) AS upgrades
    FROM trials
    WHERE (20000 * (lte_count + tried) + total_towers) // (2 * total_towers) >= if(risk_level = 'HIGH', 4000, 7000)
    GROUP BY ALL
)
SELECT *, row_number() OVER by_priority AS priority, (sum(upgrades) OVER by_priority)::BIGINT AS upgrades_so_far
FROM needs
WINDOW by_priority AS (ORDER BY risk_level = 'MEDIUM', upgrades, total_towers DESC, area)
