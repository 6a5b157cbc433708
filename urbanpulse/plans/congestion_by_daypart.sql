-- Records, mean volume and accidents per part of the day and congestion level.
WITH rows AS (
    SELECT CAST(substr(time, 1, 2) AS INTEGER) AS hour, average_speed, vehicle_count, accidents
    FROM traffic_feed
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):00') AND average_speed IS NOT NULL
)
SELECT CASE WHEN hour BETWEEN 5 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS daypart,
       CASE WHEN average_speed < 15 THEN 'Severe' WHEN average_speed < 25 THEN 'High'
            WHEN average_speed < 40 THEN 'Moderate' ELSE 'Low' END AS congestion,
       count(*) AS records, avg(vehicle_count) AS avg_vehicles,
       coalesce(sum(accidents), 0)::BIGINT AS accidents
FROM rows GROUP BY ALL ORDER BY daypart, congestion
