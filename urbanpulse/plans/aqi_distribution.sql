-- Zone-day readings per stored AQI category over 2025, all zones.
SELECT aqi_category, count(*) AS readings
FROM air_quality_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY aqi_category
