-- Congestion level from speed and peak flag from the slot hour, per traffic row.
SELECT traffic_id, average_speed,
       TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
       CASE WHEN average_speed IS NULL THEN NULL WHEN average_speed < 15 THEN 'Severe'
            WHEN average_speed < 25 THEN 'High' WHEN average_speed < 40 THEN 'Moderate'
            ELSE 'Low' END AS congestion_level,
       CASE WHEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) IN (8, 18) THEN 'Yes' ELSE 'No' END AS peak_hour
FROM traffic_feed
