SELECT operator, count(*) AS towers, coalesce(string_agg(DISTINCT radio, ',' ORDER BY radio), '') AS radio_types
FROM clean_cells
GROUP BY operator
