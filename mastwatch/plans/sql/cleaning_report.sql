WITH cells AS (
    SELECT CASE
        WHEN (net BETWEEN 1 AND 4) IS NOT TRUE THEN 0
        WHEN (isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0) IS NOT TRUE THEN 1
        WHEN (range_m > 0) IS NOT TRUE THEN 2
        ELSE 3
    END AS last_stage
    FROM cell_registry
)
SELECT stage_no, stage,
    (SELECT count(*) FROM cells WHERE last_stage >= stage_no) AS rows_left,
    (SELECT count(*) FROM cells WHERE last_stage = stage_no - 1) AS rows_removed
FROM (VALUES (0, 'loaded'), (1, 'known_operator'), (2, 'has_coordinates'), (3, 'positive_range')) stages(stage_no, stage)
