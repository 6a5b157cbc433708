-- Repeated primary keys per source feed: duplicated keys, excess rows, conflicting keys.
WITH per_key AS (
    SELECT 'city_master' AS table_name, count(*) AS n, count(DISTINCT c) AS v
    FROM (SELECT zone_id, c FROM city_master c WHERE zone_id IS NOT NULL) GROUP BY zone_id
    UNION ALL
    SELECT 'weather_feed', count(*), count(DISTINCT w) FROM weather_feed w
    WHERE date IS NOT NULL AND zone_id IS NOT NULL GROUP BY date, zone_id
    UNION ALL
    SELECT 'air_quality_feed', count(*), count(DISTINCT a) FROM air_quality_feed a
    WHERE date IS NOT NULL AND zone_id IS NOT NULL GROUP BY date, zone_id
    UNION ALL
    SELECT 'traffic_feed', count(*), count(DISTINCT t) FROM traffic_feed t
    WHERE traffic_id IS NOT NULL GROUP BY traffic_id
    UNION ALL
    SELECT 'water_feed', count(*), count(DISTINCT w) FROM water_feed w
    WHERE date IS NOT NULL AND zone_id IS NOT NULL GROUP BY date, zone_id
    UNION ALL
    SELECT 'electricity_feed', count(*), count(DISTINCT p) FROM electricity_feed p
    WHERE date IS NOT NULL AND zone_id IS NOT NULL GROUP BY date, zone_id
    UNION ALL
    SELECT 'emergency_feed', count(*), count(DISTINCT e) FROM emergency_feed e
    WHERE emergency_id IS NOT NULL GROUP BY emergency_id
    UNION ALL
    SELECT 'sensor_readings', count(*), count(DISTINCT s) FROM sensor_readings s
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY sensor_id, timestamp
), tables AS (
    SELECT unnest(['city_master', 'weather_feed', 'air_quality_feed', 'traffic_feed', 'water_feed',
                   'electricity_feed', 'emergency_feed', 'sensor_readings']) AS table_name
)
SELECT t.table_name,
       count(*) FILTER (WHERE k.n > 1) AS duplicated_keys,
       coalesce(sum(k.n - 1), 0)::BIGINT AS excess_rows,
       count(*) FILTER (WHERE k.v > 1) AS conflicting_keys
FROM tables t LEFT JOIN per_key k USING (table_name)
GROUP BY t.table_name
