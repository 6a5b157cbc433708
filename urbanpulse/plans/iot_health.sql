-- Sensor-network card over all readings.
SELECT count(*) AS total_readings,
       count(*) FILTER (WHERE status = 'Critical') AS critical_readings,
       count(*) - count(*) FILTER (WHERE status = 'Critical') AS online_readings
FROM sensor_readings
