-- AQI card for 2025, all zones: truncated mean AQI and its label.
WITH card AS (
    SELECT count(*) AS rows, coalesce(trunc(avg(aqi))::INTEGER, 0) AS avg_aqi
    FROM air_quality_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT rows, avg_aqi,
       CASE WHEN avg_aqi <= 50 THEN 'Good' WHEN avg_aqi <= 100 THEN 'Satisfactory'
            ELSE 'Moderate/Poor' END AS aqi_label
FROM card
