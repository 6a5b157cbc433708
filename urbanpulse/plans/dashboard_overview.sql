-- All headline cards for 2025, all zones, in one row.
WITH t AS (SELECT coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
                  coalesce(avg(average_speed), 0.0) AS avg_speed_kmph,
                  coalesce(sum(accidents), 0)::BIGINT AS total_accidents
           FROM traffic_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
     a AS (SELECT coalesce(trunc(avg(aqi))::INTEGER, 0) AS avg_aqi
           FROM air_quality_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
     p AS (SELECT coalesce(sum(consumption_kwh), 0.0) / 1000.0 AS consumption_mwh,
                  coalesce(sum(solar_generation_kwh), 0.0) / 1000.0 AS solar_mwh,
                  count(*) FILTER (WHERE power_outage = 'Yes') AS outages
           FROM electricity_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
     w AS (SELECT coalesce(sum(water_produced_liters), 0.0) AS produced,
                  coalesce(sum(water_consumed_liters), 0.0) AS consumed,
                  coalesce(sum(leakage_liters), 0.0) AS leaked
           FROM water_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
     e AS (SELECT count(*) AS incidents, coalesce(avg(response_time_min), 0.0) AS avg_response_min
           FROM emergency_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
     i AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Critical') AS critical
           FROM sensor_readings)
SELECT t.total_vehicles, t.avg_speed_kmph, t.total_accidents, a.avg_aqi,
       CASE WHEN a.avg_aqi <= 50 THEN 'Good' WHEN a.avg_aqi <= 100 THEN 'Satisfactory'
            ELSE 'Moderate/Poor' END AS aqi_label,
       p.consumption_mwh,
       CASE WHEN p.consumption_mwh > 0 THEN p.solar_mwh * 100.0 / p.consumption_mwh ELSE 0.0 END AS solar_pct,
       p.outages, w.consumed / 1e6 AS consumed_ml,
       CASE WHEN w.produced > 0 THEN w.leaked * 100.0 / w.produced ELSE 0.0 END AS leakage_pct,
       e.incidents, e.avg_response_min,
       i.total - i.critical AS online_readings, i.critical AS critical_readings
FROM t, a, p, w, e, i
