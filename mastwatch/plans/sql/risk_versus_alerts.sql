SELECT coalesce(a.risk_level, 'UNRATED') AS risk_level, count(DISTINCT a.area) AS rated_areas,
    count(DISTINCT r.area) AS reporting_areas, count(r.reading_id) AS readings,
    count(*) FILTER (r.alerting) AS alerts, alerts / nullif(readings, 0) AS alert_share
FROM (SELECT * FROM area_risk WHERE area IS NOT NULL) a
FULL JOIN valid_readings r ON r.area = a.area
GROUP BY 1
