-- AQI category derived from the AQI value, per air row.
SELECT date, zone_id, aqi, aqi_category,
       CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Satisfactory'
            WHEN aqi <= 200 THEN 'Moderate' WHEN aqi <= 300 THEN 'Poor'
            WHEN aqi <= 400 THEN 'Very Poor' ELSE 'Severe' END AS derived_category
FROM air_quality_feed
