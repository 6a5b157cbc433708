-- Fact rows whose zone, date or clock slot has no dimension row.
WITH z AS (SELECT zone_id FROM city_master)
SELECT 'weather_feed' AS table_name, 'zone' AS reference,
       count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) AS orphans FROM weather_feed
UNION ALL SELECT 'weather_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM weather_feed
UNION ALL SELECT 'air_quality_feed', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM air_quality_feed
UNION ALL SELECT 'air_quality_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM air_quality_feed
UNION ALL SELECT 'traffic_feed', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM traffic_feed
UNION ALL SELECT 'traffic_feed', 'time', count(*) FILTER (WHERE NOT regexp_full_match(time, '([01][0-9]|2[0-3]):00')) FROM traffic_feed
UNION ALL SELECT 'water_feed', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM water_feed
UNION ALL SELECT 'water_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM water_feed
UNION ALL SELECT 'electricity_feed', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM electricity_feed
UNION ALL SELECT 'electricity_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM electricity_feed
UNION ALL SELECT 'emergency_feed', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') FROM emergency_feed
UNION ALL SELECT 'emergency_feed', 'time', count(*) FILTER (WHERE NOT regexp_full_match(time, '([01][0-9]|2[0-3]):00')) FROM emergency_feed
UNION ALL SELECT 'sensor_readings', 'zone', count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z)) FROM sensor_readings
