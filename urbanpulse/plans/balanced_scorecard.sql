-- Zone scorecard with each fact averaged over its own rows.
WITH t AS (SELECT zone_id, avg(average_speed) AS v FROM traffic_feed GROUP BY zone_id),
     a AS (SELECT zone_id, avg(aqi) AS v FROM air_quality_feed GROUP BY zone_id),
     w AS (SELECT zone_id, 100.0 * sum(leakage_liters) / nullif(sum(water_produced_liters), 0) AS v
           FROM water_feed GROUP BY zone_id),
     p AS (SELECT zone_id, avg(solar_generation_kwh) AS v FROM electricity_feed GROUP BY zone_id),
     e AS (SELECT zone_id, avg(response_time_min) AS v FROM emergency_feed GROUP BY zone_id)
SELECT c.zone_id, c.zone,
       round(t.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_speed_kmph,
       round(a.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_aqi,
       round(w.v::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS leakage_pct,
       round(p.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_solar_kwh,
       round(e.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_response_min
FROM city_master c
LEFT JOIN t ON t.zone_id = c.zone_id LEFT JOIN a ON a.zone_id = c.zone_id
LEFT JOIN w ON w.zone_id = c.zone_id LEFT JOIN p ON p.zone_id = c.zone_id
LEFT JOIN e ON e.zone_id = c.zone_id
ORDER BY avg_aqi NULLS FIRST, leakage_pct NULLS FIRST, c.zone_id
