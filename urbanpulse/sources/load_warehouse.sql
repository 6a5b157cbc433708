-- Per-table load report; the feeds violate constraints, so nothing is written when any count is positive.
WITH z AS (SELECT zone_id FROM city_master),
checks AS (
    SELECT 'dim_city' AS table_name, count(*) AS rows_read,
           count(*) FILTER (WHERE zone_id IS NULL OR zone IS NULL OR latitude IS NULL OR longitude IS NULL
                            OR population IS NULL OR area_sq_km IS NULL OR hospitals IS NULL
                            OR police_stations IS NULL OR fire_stations IS NULL OR traffic_signals IS NULL
                            OR water_tanks IS NULL OR electric_substations IS NULL) AS null_violations,
           count(zone_id) - count(DISTINCT zone_id) AS key_violations,
           0 AS orphan_violations
    FROM city_master
    UNION ALL SELECT 'dim_date', 365, 0, 0, 0
    UNION ALL SELECT 'dim_time', 24, 0, 0, 0
    UNION ALL
    SELECT 'fact_weather', count(*), count(*) FILTER (WHERE date IS NULL OR zone_id IS NULL),
           count(*) FILTER (WHERE date IS NOT NULL AND zone_id IS NOT NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT date, zone_id FROM weather_feed WHERE date IS NOT NULL AND zone_id IS NOT NULL)),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
    FROM weather_feed
    UNION ALL
    SELECT 'fact_air_quality', count(*), count(*) FILTER (WHERE date IS NULL OR zone_id IS NULL),
           count(*) FILTER (WHERE date IS NOT NULL AND zone_id IS NOT NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT date, zone_id FROM air_quality_feed WHERE date IS NOT NULL AND zone_id IS NOT NULL)),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
    FROM air_quality_feed
    UNION ALL
    SELECT 'fact_traffic', count(*),
           count(*) FILTER (WHERE traffic_id IS NULL OR date IS NULL OR time IS NULL OR zone_id IS NULL
                            OR intersection_id IS NULL),
           count(traffic_id) - count(DISTINCT traffic_id),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                               OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):00'))
    FROM traffic_feed
    UNION ALL
    SELECT 'fact_water', count(*), count(*) FILTER (WHERE date IS NULL OR zone_id IS NULL),
           count(*) FILTER (WHERE date IS NOT NULL AND zone_id IS NOT NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT date, zone_id FROM water_feed WHERE date IS NOT NULL AND zone_id IS NOT NULL)),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
    FROM water_feed
    UNION ALL
    SELECT 'fact_electricity', count(*), count(*) FILTER (WHERE date IS NULL OR zone_id IS NULL),
           count(*) FILTER (WHERE date IS NOT NULL AND zone_id IS NOT NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT date, zone_id FROM electricity_feed WHERE date IS NOT NULL AND zone_id IS NOT NULL)),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
    FROM electricity_feed
    UNION ALL
    SELECT 'fact_emergency', count(*),
           count(*) FILTER (WHERE emergency_id IS NULL OR date IS NULL OR time IS NULL OR zone_id IS NULL
                            OR intersection_id IS NULL OR incident_type IS NULL OR severity IS NULL),
           count(emergency_id) - count(DISTINCT emergency_id),
           count(*) FILTER (WHERE (zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
                               OR date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                               OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):00'))
    FROM emergency_feed
    UNION ALL
    SELECT 'fact_iot', count(*),
           count(*) FILTER (WHERE sensor_id IS NULL OR timestamp IS NULL OR zone_id IS NULL OR sensor_type IS NULL),
           count(*) FILTER (WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)
             - (SELECT count(*) FROM (SELECT DISTINCT sensor_id, timestamp FROM sensor_readings
                                      WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)),
           count(*) FILTER (WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM z))
    FROM sensor_readings
), verdict AS (
    SELECT bool_and(null_violations = 0 AND key_violations = 0 AND orphan_violations = 0) AS clean FROM checks
)
SELECT table_name, rows_read::BIGINT AS rows_read, null_violations::BIGINT AS null_violations,
       key_violations::BIGINT AS key_violations, orphan_violations::BIGINT AS orphan_violations,
       CASE WHEN (SELECT clean FROM verdict) THEN rows_read ELSE 0 END::BIGINT AS rows_written
FROM checks
