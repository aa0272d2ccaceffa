WITH updates AS (
    SELECT *, {'radio': radio, 'lat': if(isfinite(lat), lat, NULL), 'lon': if(isfinite(lon), lon, NULL), 'range_m': range_m} AS state
    FROM cell_registry
    WHERE mcc IS NOT NULL AND net IS NOT NULL AND area IS NOT NULL AND cell IS NOT NULL AND updated IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY mcc, net, area, cell, updated)
), changes AS (
    SELECT * FROM updates
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY mcc, net, area, cell ORDER BY updated)
)
SELECT mcc, net, area, cell, (row_number() OVER in_order)::INTEGER AS version_no, state.*,
    updated AS valid_from, lead(updated) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY mcc, net, area, cell ORDER BY updated)
