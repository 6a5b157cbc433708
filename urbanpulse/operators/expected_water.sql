-- Expected daily water per zone-day pairing from population, temperature and rainfall.
WITH x AS (
    SELECT wf.date, wf.zone_id, wf.water_consumed_liters,
           CASE WHEN w.temperature IS NOT NULL AND w.rainfall_mm IS NOT NULL THEN
               round_even((c.population::DOUBLE * 135.0
                   * CASE WHEN w.temperature > 35 THEN 1.1 WHEN w.temperature > 30 THEN 1.05 ELSE 1.0 END
                   * CASE WHEN w.rainfall_mm > 20 THEN 0.96 ELSE 1.0 END)::DOUBLE, 0)
           END AS expected_liters
    FROM water_feed wf
    JOIN weather_feed w ON w.date = wf.date AND w.zone_id = wf.zone_id
    JOIN city_master c ON c.zone_id = wf.zone_id
)
SELECT date, zone_id, water_consumed_liters, expected_liters,
       water_consumed_liters - expected_liters AS residual FROM x
