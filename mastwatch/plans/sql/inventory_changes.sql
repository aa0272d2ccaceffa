WITH changes AS (
    SELECT coalesce(o.tower_id, n.tower_id) AS tower_id,
        unnest(CASE
            WHEN o.tower_id IS NULL THEN ['added']
            WHEN n.tower_id IS NULL THEN ['removed']
            ELSE [
                if(o.radio IS DISTINCT FROM n.radio, 'radio', NULL),
                if(o.net IS DISTINCT FROM n.net OR o.area IS DISTINCT FROM n.area, 'reassigned', NULL),
                if(o.lat IS DISTINCT FROM n.lat OR o.lon IS DISTINCT FROM n.lon, 'moved', NULL),
                if(o.range_m IS DISTINCT FROM n.range_m, 'range', NULL)
            ]
        END) AS change_type,
        o.radio AS old_radio, n.radio AS new_radio
    FROM current_towers o
    FULL JOIN (SELECT * FROM clean_cells WHERE newest) n ON n.tower_id = o.tower_id
)
SELECT * FROM changes WHERE change_type IS NOT NULL
