-- Zone scorecard over the literal traffic-anchored chain of left joins.
WITH tuples AS (
    SELECT c.zone_id, c.zone, t.average_speed, a.aqi, w.leakage_liters,
           w.water_produced_liters, p.solar_generation_kwh, e.response_time_min
    FROM city_master c
    LEFT JOIN traffic_feed t ON t.zone_id = c.zone_id
    LEFT JOIN air_quality_feed a ON a.zone_id = c.zone_id AND a.date = t.date
    LEFT JOIN water_feed w ON w.zone_id = c.zone_id AND w.date = t.date
    LEFT JOIN electricity_feed p ON p.zone_id = c.zone_id AND p.date = t.date
    LEFT JOIN emergency_feed e ON e.zone_id = c.zone_id AND e.date = t.date
)
SELECT zone_id, zone,
       round(avg(average_speed)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_speed_kmph,
       round(avg(aqi)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_aqi,
       round((100.0 * sum(leakage_liters) / nullif(sum(water_produced_liters), 0))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE
           AS leakage_pct,
       round(avg(solar_generation_kwh)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_solar_kwh,
       round(avg(response_time_min)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_response_min
FROM tuples
GROUP BY zone_id, zone
ORDER BY avg_aqi NULLS FIRST, leakage_pct NULLS FIRST, zone_id
