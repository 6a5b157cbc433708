-- Expected vehicles per traffic row from population, peak hour and weather.
WITH x AS (
    SELECT t.traffic_id, t.zone_id, t.vehicle_count,
           greatest(40, trunc(c.population::DOUBLE / 900.0
                 * CASE WHEN TRY_CAST(split_part(t.time, ':', 1) AS INTEGER) IN (8, 18) THEN 2.2 ELSE 1.0 END
                 * CASE t.weather WHEN 'Rain' THEN 1.1 WHEN 'Storm' THEN 1.2 ELSE 1.0 END)::BIGINT)
             AS expected_vehicles
    FROM traffic_feed t JOIN city_master c ON t.zone_id = c.zone_id
)
SELECT traffic_id, zone_id, vehicle_count, expected_vehicles,
       vehicle_count - expected_vehicles AS residual
FROM x
