-- Null counts of every required column of every source feed.
UNPIVOT (SELECT 'city_master' AS table_name,
                count(*) FILTER (WHERE zone_id IS NULL) AS zone_id, count(*) FILTER (WHERE zone IS NULL) AS zone,
                count(*) FILTER (WHERE latitude IS NULL) AS latitude, count(*) FILTER (WHERE longitude IS NULL) AS longitude,
                count(*) FILTER (WHERE population IS NULL) AS population, count(*) FILTER (WHERE area_sq_km IS NULL) AS area_sq_km,
                count(*) FILTER (WHERE hospitals IS NULL) AS hospitals, count(*) FILTER (WHERE police_stations IS NULL) AS police_stations,
                count(*) FILTER (WHERE fire_stations IS NULL) AS fire_stations, count(*) FILTER (WHERE traffic_signals IS NULL) AS traffic_signals,
                count(*) FILTER (WHERE water_tanks IS NULL) AS water_tanks,
                count(*) FILTER (WHERE electric_substations IS NULL) AS electric_substations
         FROM city_master)
ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE null_rows
UNION ALL
SELECT 'weather_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM weather_feed
UNION ALL SELECT 'weather_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM weather_feed
UNION ALL SELECT 'air_quality_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM air_quality_feed
UNION ALL SELECT 'air_quality_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM air_quality_feed
UNION ALL SELECT 'water_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM water_feed
UNION ALL SELECT 'water_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM water_feed
UNION ALL SELECT 'electricity_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM electricity_feed
UNION ALL SELECT 'electricity_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM electricity_feed
UNION ALL SELECT 'traffic_feed', 'traffic_id', count(*) FILTER (WHERE traffic_id IS NULL) FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'time', count(*) FILTER (WHERE time IS NULL) FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'intersection_id', count(*) FILTER (WHERE intersection_id IS NULL) FROM traffic_feed
UNION ALL SELECT 'emergency_feed', 'emergency_id', count(*) FILTER (WHERE emergency_id IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'time', count(*) FILTER (WHERE time IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'intersection_id', count(*) FILTER (WHERE intersection_id IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'incident_type', count(*) FILTER (WHERE incident_type IS NULL) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'severity', count(*) FILTER (WHERE severity IS NULL) FROM emergency_feed
UNION ALL SELECT 'sensor_readings', 'sensor_id', count(*) FILTER (WHERE sensor_id IS NULL) FROM sensor_readings
UNION ALL SELECT 'sensor_readings', 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM sensor_readings
UNION ALL SELECT 'sensor_readings', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM sensor_readings
UNION ALL SELECT 'sensor_readings', 'sensor_type', count(*) FILTER (WHERE sensor_type IS NULL) FROM sensor_readings
