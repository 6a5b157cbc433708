-- Reporting gaps longer than six hours per sensor of a known zone.
WITH r AS (
    SELECT DISTINCT s.sensor_id, s.zone_id, s.sensor_type, s.timestamp
    FROM sensor_readings s WHERE s.zone_id IN (SELECT zone_id FROM city_master)
), p AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_start FROM r
)
SELECT p.sensor_id, p.zone_id, c.zone, p.sensor_type, p.gap_start, p.timestamp AS gap_end,
       epoch_us(coalesce(p.timestamp, (SELECT max(timestamp) FROM r)) - p.gap_start) / 3.6e9 AS gap_hours
FROM (SELECT * FROM p UNION ALL
      SELECT sensor_id, arg_max(zone_id, timestamp), arg_max(sensor_type, timestamp), NULL, max(timestamp)
      FROM r GROUP BY sensor_id) p JOIN city_master c ON c.zone_id = p.zone_id
WHERE p.gap_start IS NOT NULL AND epoch_us(coalesce(p.timestamp, (SELECT max(timestamp) FROM r)) - p.gap_start) / 3.6e9 > 6
ORDER BY gap_hours DESC, p.sensor_id, gap_end
