-- Water card for 2025, all zones.
WITH s AS (
    SELECT coalesce(sum(water_produced_liters), 0.0) AS produced,
           coalesce(sum(water_consumed_liters), 0.0) AS consumed,
           coalesce(sum(leakage_liters), 0.0) AS leaked
    FROM water_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT produced / 1e6 AS produced_ml, consumed / 1e6 AS consumed_ml,
       CASE WHEN produced > 0 THEN leaked * 100.0 / produced ELSE 0.0 END AS leakage_pct
FROM s
