-- Mean vehicles and speed per time label over 2025, all zones.
SELECT time, avg(vehicle_count) AS avg_vehicles, avg(average_speed) AS avg_speed
FROM traffic_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY time ORDER BY time
