-- Reading and battery level filled forward per sensor in time order, 0 before any value.
SELECT s.sensor_id, s.timestamp, s.sensor_type, s.reading, s.battery_level,
       coalesce(last_value(s.reading IGNORE NULLS) OVER w, 0.0) AS reading_filled,
       coalesce(last_value(s.battery_level IGNORE NULLS) OVER w, 0.0) AS battery_filled
FROM sensor_readings s
WHERE s.zone_id IN (SELECT zone_id FROM city_master)
WINDOW w AS (PARTITION BY s.sensor_id ORDER BY s.timestamp
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
