-- Yearly water balance per zone in megalitres with the leakage rate.
SELECT w.zone_id, c.zone,
       round((sum(w.water_produced_liters) / 1e6)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS total_produced_ml,
       round((sum(w.water_consumed_liters) / 1e6)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS total_consumed_ml,
       round((sum(w.leakage_liters) / 1e6)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS total_lost_ml,
       round((100.0 * sum(w.leakage_liters) / nullif(sum(w.water_produced_liters), 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE
           AS leakage_rate_pct,
       count(*) FILTER (WHERE w.pipe_burst = 'Yes') AS total_pipe_bursts
FROM water_feed w JOIN city_master c ON w.zone_id = c.zone_id
GROUP BY w.zone_id, c.zone
ORDER BY leakage_rate_pct DESC NULLS LAST, w.zone_id
