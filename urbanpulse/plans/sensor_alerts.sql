-- Sensors with mean battery below 30 or more than ten critical readings.
SELECT s.sensor_id, s.zone_id, c.zone, s.sensor_type,
       avg(s.battery_level) AS avg_battery_level,
       count(*) FILTER (WHERE s.status = 'Critical') AS critical_alerts
FROM sensor_readings s JOIN city_master c ON s.zone_id = c.zone_id
GROUP BY s.sensor_id, s.zone_id, c.zone, s.sensor_type
HAVING avg(s.battery_level) < 30 OR count(*) FILTER (WHERE s.status = 'Critical') > 10
ORDER BY avg_battery_level NULLS LAST, s.sensor_id
