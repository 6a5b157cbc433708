-- Expected daily electricity per zone-day pairing from population, temperature and weather.
WITH x AS (
    SELECT p.date, p.zone_id, p.consumption_kwh,
           CASE WHEN w.temperature IS NOT NULL THEN
               c.population::DOUBLE * 0.02
               * CASE WHEN w.temperature > 35 THEN 1.4 WHEN w.temperature > 30 THEN 1.2
                      WHEN w.temperature < 15 THEN 1.15 ELSE 1.0 END
               * CASE w.weather WHEN 'Storm' THEN 1.08 WHEN 'Rain' THEN 1.03 ELSE 1.0 END
           END AS expected_kwh
    FROM electricity_feed p
    JOIN weather_feed w ON w.date = p.date AND w.zone_id = p.zone_id
    JOIN city_master c ON c.zone_id = p.zone_id
)
SELECT date, zone_id, consumption_kwh, expected_kwh, consumption_kwh - expected_kwh AS residual FROM x
