-- Emergency card for 2025, all zones.
SELECT count(*) AS incidents, coalesce(avg(response_time_min), 0.0) AS avg_response_min
FROM emergency_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
