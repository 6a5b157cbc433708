-- Integer codes of the training frame's weather labels in code-point order.
WITH daily AS (SELECT DISTINCT date, zone_id FROM traffic_feed WHERE zone_id IS NOT NULL),
labels AS (
    SELECT DISTINCT w.weather
    FROM weather_feed w
    JOIN daily d ON d.date = w.date AND d.zone_id = w.zone_id
    JOIN air_quality_feed a ON a.date = w.date AND a.zone_id = w.zone_id
    JOIN electricity_feed p ON p.date = w.date AND p.zone_id = w.zone_id
    JOIN water_feed wa ON wa.date = w.date AND wa.zone_id = w.zone_id
    WHERE w.weather IS NOT NULL
)
SELECT weather, (row_number() OVER (ORDER BY weather) - 1)::INTEGER AS weather_code FROM labels
