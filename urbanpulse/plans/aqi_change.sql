-- Month-over-month change of mean AQI per zone over 2025.
WITH frame AS (SELECT c.zone_id, m.month FROM city_master c, (SELECT unnest(range(1, 13)) AS month) m),
     monthly AS (SELECT zone_id, month(date) AS month, avg(aqi) AS avg_aqi
                 FROM air_quality_feed WHERE year(date) = 2025 GROUP BY ALL),
     cur AS (SELECT f.zone_id, f.month, m.avg_aqi, p.avg_aqi AS previous_avg_aqi
             FROM frame f
             LEFT JOIN monthly m ON m.zone_id = f.zone_id AND m.month = f.month
             LEFT JOIN monthly p ON p.zone_id = f.zone_id AND p.month = f.month - 1)
SELECT zone_id, month::INTEGER AS month, avg_aqi, previous_avg_aqi,
       CASE WHEN previous_avg_aqi IS NULL OR previous_avg_aqi = 0 THEN 0.0
            ELSE (coalesce(avg_aqi, 0) - previous_avg_aqi) / previous_avg_aqi END AS aqi_change
FROM cur ORDER BY zone_id, month
