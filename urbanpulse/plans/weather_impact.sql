-- Demand, air quality and accident rate per reported weather label.
WITH t AS (SELECT date, zone_id, sum(vehicle_count) AS vehicles, count(*) AS traffic_rows,
                  sum(accidents) AS accidents FROM traffic_feed GROUP BY ALL),
     a AS (SELECT date, zone_id, avg(aqi) AS aqi FROM air_quality_feed GROUP BY ALL),
     p AS (SELECT date, zone_id, sum(consumption_kwh) AS kwh FROM electricity_feed GROUP BY ALL),
     w AS (SELECT date, zone_id, sum(water_consumed_liters) AS water FROM water_feed GROUP BY ALL),
     obs AS (SELECT x.weather, t.vehicles, t.traffic_rows, t.accidents, a.aqi, p.kwh, w.water
             FROM weather_feed x
             LEFT JOIN t USING (date, zone_id) LEFT JOIN a USING (date, zone_id)
             LEFT JOIN p USING (date, zone_id) LEFT JOIN w USING (date, zone_id))
SELECT weather, count(*) AS zone_days, avg(vehicles) AS avg_vehicles, avg(aqi) AS avg_aqi,
       avg(kwh) AS avg_kwh, avg(water) AS avg_water,
       100.0 * coalesce(sum(accidents), 0) / nullif(sum(traffic_rows), 0) AS accident_rate_pct
FROM obs GROUP BY weather ORDER BY weather NULLS FIRST
