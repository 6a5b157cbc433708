-- Rows of each warehouse table as built from the feeds.
SELECT 'dim_city' AS table_name, count(*) AS row_count FROM city_master
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_time', 24
UNION ALL SELECT 'fact_weather', count(*) FROM weather_feed
UNION ALL SELECT 'fact_air_quality', count(*) FROM air_quality_feed
UNION ALL SELECT 'fact_traffic', count(*) FROM traffic_feed
UNION ALL SELECT 'fact_water', count(*) FROM water_feed
UNION ALL SELECT 'fact_electricity', count(*) FROM electricity_feed
UNION ALL SELECT 'fact_emergency', count(*) FROM emergency_feed
UNION ALL SELECT 'fact_iot', count(*) FROM sensor_readings
