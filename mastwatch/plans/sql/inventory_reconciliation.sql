WITH listed AS (
    SELECT tower_id, count(*) AS entries, count(DISTINCT {'operator': operator, 'area': area}) AS identities
    FROM tower_inventory
    GROUP BY tower_id
), heard AS (
    SELECT tower_id, count(DISTINCT reading_id) AS readings, max(received_at) AS last_received_at
    FROM tower_readings
    GROUP BY tower_id
)
SELECT tower_id, coalesce(l.entries, 0) AS entries, coalesce(l.identities, 0) AS identities,
    coalesce(h.readings, 0) AS readings, h.last_received_at,
    CASE WHEN l.entries IS NULL THEN 'unlisted' WHEN h.readings IS NULL THEN 'silent' ELSE 'reporting' END AS status
FROM listed l FULL JOIN heard h USING (tower_id)
WHERE tower_id IS NOT NULL
