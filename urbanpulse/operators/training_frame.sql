-- Zone-day modelling table with calendar features.
WITH daily AS (
    SELECT date, zone_id, coalesce(sum(vehicle_count), 0)::BIGINT AS traffic_volume,
           avg(average_speed) AS avg_speed
    FROM traffic_feed WHERE zone_id IS NOT NULL GROUP BY date, zone_id
)
SELECT w.date, w.zone_id, w.temperature, w.humidity, w.rainfall_mm AS rainfall, w.weather,
       d.traffic_volume, d.avg_speed, a.aqi, p.consumption_kwh, wa.water_consumed_liters,
       month(w.date)::INTEGER AS month, (isodow(w.date) - 1)::INTEGER AS day_of_week,
       CASE WHEN isodow(w.date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM weather_feed w
JOIN daily d ON d.date = w.date AND d.zone_id = w.zone_id
JOIN air_quality_feed a ON a.date = w.date AND a.zone_id = w.zone_id
JOIN electricity_feed p ON p.date = w.date AND p.zone_id = w.zone_id
JOIN water_feed wa ON wa.date = w.date AND wa.zone_id = w.zone_id
