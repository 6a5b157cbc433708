-- Distance of each sensor's daily mean from the zone's official value.
WITH readings AS (
    SELECT DISTINCT sensor_id, timestamp, zone_id, sensor_type, reading FROM sensor_readings
    WHERE reading IS NOT NULL AND zone_id IN (SELECT zone_id FROM city_master)
), daily AS (
    SELECT sensor_id, zone_id, sensor_type, timestamp::DATE AS date, avg(reading) AS measured
    FROM readings GROUP BY ALL
), reported AS (
    SELECT zone_id, date, 'Temperature' AS sensor_type, temperature AS value FROM weather_feed
    UNION ALL SELECT zone_id, date, 'Humidity', humidity FROM weather_feed
    UNION ALL SELECT zone_id, date, 'AQI', aqi FROM air_quality_feed
), official AS (
    SELECT zone_id, date, sensor_type, avg(value) AS official FROM reported
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, zone_id, sensor_type, count(*) AS days, avg(measured - official) AS bias,
       avg(abs(measured - official)) AS mean_gap, max(abs(measured - official)) AS worst_gap
FROM daily JOIN official USING (zone_id, date, sensor_type)
GROUP BY sensor_id, zone_id, sensor_type
