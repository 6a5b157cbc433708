-- Streamed sensor dashboard once all readings are in: the same figures as the batch dashboard.
SELECT CAST(s.timestamp AS DATE) AS date, s.zone_id, c.zone, s.sensor_type,
       count(DISTINCT s.sensor_id) AS sensor_count,
       avg(s.reading) AS avg_reading,
       count(*) FILTER (WHERE s.status = 'Critical') AS critical_alert_count,
       count(*) FILTER (WHERE s.status = 'Warning') AS warning_alert_count,
       avg(s.battery_level) AS avg_battery_level
FROM sensor_readings s JOIN city_master c ON s.zone_id = c.zone_id
GROUP BY CAST(s.timestamp AS DATE), s.zone_id, c.zone, s.sensor_type
