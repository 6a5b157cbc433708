-- Per zone and month of 2025: incidents per 100,000 residents, accident rate, severe congestion share, unsafe AQI days.
WITH frame AS (SELECT c.zone_id, c.zone, c.population, m.month
               FROM city_master c, (SELECT unnest(range(1, 13)) AS month) m),
     e AS (SELECT zone_id, month(date) AS month, count(DISTINCT emergency_id) AS incidents FROM emergency_feed
           WHERE year(date) = 2025 GROUP BY ALL),
     t AS (SELECT zone_id, month(date) AS month, count(*) AS records, sum(accidents) AS accidents,
                  count(*) FILTER (WHERE average_speed < 15) AS severe, count(average_speed) AS speeds
           FROM traffic_feed WHERE year(date) = 2025 GROUP BY ALL),
     a AS (SELECT zone_id, month(date) AS month, count(DISTINCT date) FILTER (WHERE aqi > 150) AS unsafe
           FROM air_quality_feed WHERE year(date) = 2025 GROUP BY ALL)
SELECT f.zone_id, f.zone, f.month::INTEGER AS month, coalesce(e.incidents, 0) AS incidents,
       coalesce(e.incidents, 0) * 100000.0 / nullif(f.population, 0) AS incidents_per_100k,
       100.0 * coalesce(t.accidents, 0) / nullif(t.records, 0) AS accident_rate_pct,
       100.0 * t.severe / nullif(t.speeds, 0) AS severe_congestion_pct,
       coalesce(a.unsafe, 0)::BIGINT AS unsafe_aqi_days
FROM frame f
LEFT JOIN e USING (zone_id, month) LEFT JOIN t USING (zone_id, month) LEFT JOIN a USING (zone_id, month)
ORDER BY f.zone_id, f.month
