WITH documents AS (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(payload)
            THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM weather_responses
), answers AS (
    SELECT response_id, lat, lon, fetched_at, doc IS NULL AS failed,
        TRY_CAST((doc->'$.current.temperature_2m')::VARCHAR AS DOUBLE) AS temperature,
        TRY_CAST((doc->'$.current.wind_speed_10m')::VARCHAR AS DOUBLE) AS wind_speed,
        TRY_CAST((doc->'$.current.rain')::VARCHAR AS DOUBLE) AS rain,
        CASE WHEN json_type(doc, '$.current.cloud_cover') LIKE '%BIGINT'
            THEN TRY_CAST(doc->>'$.current.cloud_cover' AS BIGINT) END AS cloud_cover
    FROM documents
)
SELECT *,
    CASE
        WHEN rain > 5 OR wind_speed > 40 THEN 'HIGH'
        WHEN rain > 1 OR wind_speed > 20 OR cloud_cover > 80 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS weather_impact
FROM answers
