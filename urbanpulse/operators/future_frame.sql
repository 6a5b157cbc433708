-- Feature rows for every zone and day of 2026-01-01..2026-01-30 from the zone's January history.
WITH daily AS (SELECT DISTINCT date, zone_id FROM traffic_feed WHERE zone_id IS NOT NULL),
labels AS (
    SELECT DISTINCT w.weather
    FROM weather_feed w
    JOIN daily d ON d.date = w.date AND d.zone_id = w.zone_id
    JOIN air_quality_feed a ON a.date = w.date AND a.zone_id = w.zone_id
    JOIN electricity_feed p ON p.date = w.date AND p.zone_id = w.zone_id
    JOIN water_feed wa ON wa.date = w.date AND wa.zone_id = w.zone_id
    WHERE w.weather IS NOT NULL
), codes AS (
    SELECT weather, (row_number() OVER (ORDER BY weather) - 1)::INTEGER AS weather_code FROM labels
), hist AS (
    SELECT zone_id, avg(temperature) AS temperature, avg(humidity) AS humidity,
           avg(rainfall_mm) AS rainfall
    FROM weather_feed WHERE month(date) = 1 GROUP BY zone_id
), counts AS (
    SELECT zone_id, weather, count(*) AS n FROM weather_feed
    WHERE month(date) = 1 AND weather IS NOT NULL GROUP BY zone_id, weather
), modal AS (
    SELECT zone_id, weather FROM (
        SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, weather) AS rn FROM counts)
    WHERE rn = 1
), frame AS (
    SELECT c.zone_id, d::DATE AS date
    FROM city_master c, (SELECT unnest(range(DATE '2026-01-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS d)
)
SELECT f.date, f.zone_id, h.temperature, h.humidity, h.rainfall, m.weather,
       coalesce(k.weather_code, 0) AS weather_code, month(f.date)::INTEGER AS month,
       (isodow(f.date) - 1)::INTEGER AS day_of_week,
       CASE WHEN isodow(f.date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM frame f
LEFT JOIN hist h ON h.zone_id = f.zone_id
LEFT JOIN modal m ON m.zone_id = f.zone_id
LEFT JOIN codes k ON k.weather = m.weather
