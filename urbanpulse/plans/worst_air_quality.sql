-- The three zones with the highest rounded mean AQI.
SELECT a.zone_id, c.zone,
       round(avg(a.aqi)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_aqi,
       max(a.aqi) AS max_aqi,
       count(*) FILTER (WHERE a.aqi > 150) AS days_above_safe_aqi,
       round(avg(a.pm2_5)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_pm2_5,
       round(avg(a.pm10)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_pm10
FROM air_quality_feed a JOIN city_master c ON a.zone_id = c.zone_id
GROUP BY a.zone_id, c.zone
ORDER BY avg_aqi DESC NULLS LAST, a.zone_id
LIMIT 3
