-- Sensor status derived from the battery level, per reading.
SELECT sensor_id, timestamp, battery_level, status,
       CASE WHEN battery_level IS NULL THEN NULL WHEN battery_level < 25 THEN 'Critical'
            WHEN battery_level < 50 THEN 'Warning' ELSE 'Normal' END AS derived_status
FROM sensor_readings
