WITH scores AS (
    SELECT 'health_scores' AS mart, (25 + 25 * coalesce(list_position(['GSM', 'UMTS', 'LTE'], radio), 0))::DOUBLE AS score
    FROM clean_cells
    UNION ALL
    SELECT 'operator_performance', ((20000 * count(*) FILTER (radio = 'LTE') + count(*)) // (2 * count(*))) / 100
    FROM clean_cells
    GROUP BY net
    UNION ALL
    SELECT 'regional_risk', (10000 - (20000 * count(*) FILTER (radio = 'LTE') + count(*)) // (2 * count(*))) / 100
    FROM clean_cells
    GROUP BY area
)
SELECT mart, count(score) AS row_count, min(score) AS min_score, avg(score) AS avg_score, max(score) AS max_score
FROM (VALUES ('health_scores'), ('operator_performance'), ('regional_risk')) marts(mart)
LEFT JOIN scores USING (mart)
GROUP BY mart
