-- Daily city water in megalitres over 2025, all zones.
SELECT date, sum(water_produced_liters) / 1e6 AS produced_ml,
       sum(water_consumed_liters) / 1e6 AS consumed_ml, sum(leakage_liters) / 1e6 AS leaked_ml
FROM water_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY date ORDER BY date
