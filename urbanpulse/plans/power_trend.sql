-- Daily city consumption and solar in MWh over 2025, all zones.
SELECT date, sum(consumption_kwh) / 1000.0 AS consumption_mwh,
       sum(solar_generation_kwh) / 1000.0 AS solar_mwh
FROM electricity_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY date ORDER BY date
