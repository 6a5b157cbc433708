-- One row per zone and day of 2025 with each fact's daily figure.
WITH frame AS (
    SELECT c.zone_id, d::DATE AS date
    FROM city_master c, (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS d)
),
t AS (SELECT zone_id, date, sum(vehicle_count)::BIGINT AS total_vehicles, avg(average_speed) AS avg_speed
      FROM traffic_feed GROUP BY ALL),
wx AS (SELECT zone_id, date, avg(temperature) AS avg_temperature, sum(rainfall_mm) AS total_rainfall
       FROM weather_feed GROUP BY ALL),
a AS (SELECT zone_id, date, avg(aqi) AS avg_aqi FROM air_quality_feed GROUP BY ALL),
w AS (SELECT zone_id, date, sum(water_consumed_liters) AS water_consumed FROM water_feed GROUP BY ALL),
p AS (SELECT zone_id, date, sum(consumption_kwh) AS consumption_kwh FROM electricity_feed GROUP BY ALL),
e AS (SELECT zone_id, date, count(*) AS incidents FROM emergency_feed GROUP BY ALL),
s AS (SELECT zone_id, CAST(timestamp AS DATE) AS date,
             count(*) FILTER (WHERE status = 'Critical') AS critical_readings
      FROM sensor_readings GROUP BY ALL)
SELECT f.zone_id, f.date, t.total_vehicles, t.avg_speed, wx.avg_temperature, wx.total_rainfall,
       a.avg_aqi, w.water_consumed, p.consumption_kwh,
       coalesce(e.incidents, 0) AS incidents, coalesce(s.critical_readings, 0) AS critical_readings
FROM frame f
LEFT JOIN t USING (zone_id, date) LEFT JOIN wx USING (zone_id, date) LEFT JOIN a USING (zone_id, date)
LEFT JOIN w USING (zone_id, date) LEFT JOIN p USING (zone_id, date) LEFT JOIN e USING (zone_id, date)
LEFT JOIN s USING (zone_id, date)
ORDER BY f.zone_id, f.date
