-- The measure set per zone and month of 2025, each fact aggregated alone.
WITH frame AS (SELECT c.zone_id, m.month FROM city_master c, (SELECT unnest(range(1, 13)) AS month) m),
     t AS (SELECT zone_id, month(date) AS month, sum(vehicle_count)::BIGINT AS total_vehicles,
                  avg(average_speed) AS average_speed,
                  sum(vehicle_count) FILTER (WHERE peak_hour = 'Yes')::BIGINT AS peak_traffic
           FROM traffic_feed WHERE year(date) = 2025 GROUP BY ALL),
     a AS (SELECT zone_id, month(date) AS month, avg(aqi) AS average_aqi
           FROM air_quality_feed WHERE year(date) = 2025 GROUP BY ALL),
     p AS (SELECT zone_id, month(date) AS month, sum(consumption_kwh) AS total_electricity,
                  sum(peak_load_kwh) AS electricity_demand
           FROM electricity_feed WHERE year(date) = 2025 GROUP BY ALL),
     w AS (SELECT zone_id, month(date) AS month, sum(water_consumed_liters) AS total_water,
                  coalesce(sum(leakage_liters) / nullif(sum(water_produced_liters), 0), 0.0) AS water_leakage_ratio
           FROM water_feed WHERE year(date) = 2025 GROUP BY ALL),
     e AS (SELECT zone_id, month(date) AS month, count(*) AS total_emergencies,
                  avg(response_time_min) AS emergency_response_time
           FROM emergency_feed WHERE year(date) = 2025 GROUP BY ALL),
     wx AS (SELECT zone_id, month(date) AS month, avg(temperature) AS average_temperature,
                   sum(rainfall_mm) AS rainfall
            FROM weather_feed WHERE year(date) = 2025 GROUP BY ALL)
SELECT f.zone_id, f.month::INTEGER AS month, t.total_vehicles, t.average_speed, t.peak_traffic,
       a.average_aqi, p.total_electricity, p.electricity_demand, w.total_water,
       coalesce(w.water_leakage_ratio, 0.0) AS water_leakage_ratio,
       e.total_emergencies, e.emergency_response_time, wx.average_temperature, wx.rainfall
FROM frame f
LEFT JOIN t USING (zone_id, month) LEFT JOIN a USING (zone_id, month)
LEFT JOIN p USING (zone_id, month) LEFT JOIN w USING (zone_id, month)
LEFT JOIN e USING (zone_id, month) LEFT JOIN wx USING (zone_id, month)
ORDER BY f.zone_id, f.month
