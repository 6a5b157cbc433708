-- Traffic card for 2025, all zones.
SELECT count(*) AS rows,
       coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
       coalesce(avg(average_speed), 0.0) AS avg_speed_kmph,
       coalesce(sum(accidents), 0)::BIGINT AS total_accidents
FROM traffic_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
