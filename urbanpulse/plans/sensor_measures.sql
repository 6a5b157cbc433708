-- Distinct sensors per zone: total, online and critical.
SELECT s.zone_id,
       count(DISTINCT s.sensor_id) AS total_sensors,
       count(DISTINCT s.sensor_id) FILTER (WHERE s.status IN ('Normal', 'Warning')) AS online_sensors,
       count(DISTINCT s.sensor_id) FILTER (WHERE s.status = 'Critical') AS critical_sensors
FROM sensor_readings s JOIN city_master c ON s.zone_id = c.zone_id
GROUP BY s.zone_id ORDER BY s.zone_id
