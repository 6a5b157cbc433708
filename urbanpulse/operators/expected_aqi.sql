-- Expected AQI per zone-day pairing from the baseline and the day's weather.
WITH x AS (
    SELECT a.date, a.zone_id, a.aqi,
           b.baseline_aqi + 1.2 * (w.temperature - 25.0) + (-0.8) * w.windspeed_kmph
             + (-0.9) * w.rainfall_mm
             + CASE w.weather WHEN 'Sunny' THEN 8.0 WHEN 'Cloudy' THEN 3.0 WHEN 'Rain' THEN -20.0
                              WHEN 'Storm' THEN -30.0 WHEN 'Fog' THEN 18.0 ELSE 0.0 END AS raw
    FROM air_quality_feed a
    JOIN weather_feed w ON w.date = a.date AND w.zone_id = a.zone_id
    JOIN aqi_baselines b ON b.zone_id = a.zone_id
), e AS (
    SELECT date, zone_id, aqi,
           CASE WHEN raw IS NOT NULL THEN
               least(greatest(round_even(raw::DOUBLE, 0), 20.0), 500.0)::INTEGER
           END AS expected_aqi
    FROM x
)
SELECT date, zone_id, aqi, expected_aqi, aqi - expected_aqi AS residual FROM e
