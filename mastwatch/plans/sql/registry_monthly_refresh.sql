WITH lines AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM registry_lines
), headers AS (
    SELECT file_name, list_transform(fields, lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS names
    FROM lines
    WHERE line_no = 1
), cells AS (
    SELECT fields[list_position(names, 'radio')] AS radio,
        TRY_CAST(regexp_extract(fields[list_position(names, 'mcc')], '^\s*[+-]?\d+\s*$') AS INTEGER) AS mcc,
        TRY_CAST(regexp_extract(fields[list_position(names, 'net')], '^\s*[+-]?\d+\s*$') AS INTEGER) AS net,
        TRY_CAST(regexp_extract(fields[list_position(names, 'area')], '^\s*[+-]?\d+\s*$') AS BIGINT) AS area,
        TRY_CAST(regexp_extract(fields[list_position(names, 'cell')], '^\s*[+-]?\d+\s*$') AS BIGINT) AS cell,
        TRY_CAST(fields[list_position(names, 'lat')] AS DOUBLE) AS lat,
        TRY_CAST(fields[list_position(names, 'lon')] AS DOUBLE) AS lon
    FROM lines JOIN headers USING (file_name)
    WHERE line_no <> 1
)
SELECT cell AS tower_id, if(net > 0, ['Orange', 'Vodafone', 'e&', 'WE'][net], NULL) AS operator, radio, lat, lon, area
FROM cells
WHERE mcc = 602 AND coalesce(net, 0) NOT IN (10, 11) AND isfinite(lat) AND isfinite(lon)
