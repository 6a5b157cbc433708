-- Telemetry fact table after the whole feed is ingested: one row per valid key.
SELECT DISTINCT s.sensor_id, s.timestamp, s.zone_id, s.sensor_type, s.reading, s.status,
       s.battery_level, s.unit
FROM sensor_readings s
WHERE s.sensor_id IS NOT NULL AND s.timestamp IS NOT NULL AND s.sensor_type IS NOT NULL
  AND s.zone_id IN (SELECT zone_id FROM city_master)
