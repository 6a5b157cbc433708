-- The balanced zone scorecard per calendar month of 2025.
WITH frame AS (SELECT c.zone_id, c.zone, m.month
               FROM city_master c, (SELECT unnest(range(1, 13)) AS month) m),
     t AS (SELECT zone_id, month(date) AS month, avg(average_speed) AS v FROM traffic_feed
           WHERE year(date) = 2025 GROUP BY ALL),
     a AS (SELECT zone_id, month(date) AS month, avg(aqi) AS v FROM air_quality_feed
           WHERE year(date) = 2025 GROUP BY ALL),
     w AS (SELECT zone_id, month(date) AS month,
                  100.0 * sum(leakage_liters) / nullif(sum(water_produced_liters), 0) AS v
           FROM water_feed WHERE year(date) = 2025 GROUP BY ALL),
     p AS (SELECT zone_id, month(date) AS month, avg(solar_generation_kwh) AS v FROM electricity_feed
           WHERE year(date) = 2025 GROUP BY ALL),
     e AS (SELECT zone_id, month(date) AS month, avg(response_time_min) AS v FROM emergency_feed
           WHERE year(date) = 2025 GROUP BY ALL)
SELECT f.zone_id, f.zone, f.month::INTEGER AS month,
       round(t.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_speed_kmph,
       round(a.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_aqi,
       round(w.v::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS leakage_pct,
       round(p.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_solar_kwh,
       round(e.v::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_response_min
FROM frame f
LEFT JOIN t USING (zone_id, month) LEFT JOIN a USING (zone_id, month)
LEFT JOIN w USING (zone_id, month) LEFT JOIN p USING (zone_id, month)
LEFT JOIN e USING (zone_id, month)
ORDER BY f.zone_id, f.month
