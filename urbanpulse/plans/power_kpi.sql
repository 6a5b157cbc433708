-- Power card for 2025, all zones.
WITH s AS (
    SELECT coalesce(sum(consumption_kwh), 0.0) / 1000.0 AS consumption_mwh,
           coalesce(sum(solar_generation_kwh), 0.0) / 1000.0 AS solar_mwh,
           count(*) FILTER (WHERE power_outage = 'Yes') AS outages
    FROM electricity_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT consumption_mwh, solar_mwh,
       CASE WHEN consumption_mwh > 0 THEN solar_mwh * 100.0 / consumption_mwh ELSE 0.0 END AS solar_pct,
       outages
FROM s
