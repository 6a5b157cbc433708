-- Yearly consumption and solar generation per zone in MWh with the solar share.
SELECT p.zone_id, c.zone,
       round((sum(p.consumption_kwh) / 1000.0)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS total_consumption_mwh,
       round((sum(p.solar_generation_kwh) / 1000.0)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS total_solar_mwh,
       round((100.0 * sum(p.solar_generation_kwh) / nullif(sum(p.consumption_kwh), 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE
           AS solar_offset_pct,
       round(avg(p.battery_level_pct)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_battery_storage_pct,
       count(*) FILTER (WHERE p.power_outage = 'Yes') AS outage_occurrences
FROM electricity_feed p JOIN city_master c ON p.zone_id = c.zone_id
GROUP BY p.zone_id, c.zone
ORDER BY solar_offset_pct DESC NULLS LAST, p.zone_id
