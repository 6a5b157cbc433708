-- Week-over-week vehicle growth per zone and day of 2025.
WITH frame AS (
    SELECT c.zone_id, d::DATE AS date
    FROM city_master c, (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS d)
), daily AS (
    SELECT zone_id, date, sum(vehicle_count)::BIGINT AS total_vehicles FROM traffic_feed GROUP BY ALL
), cur AS (
    SELECT f.zone_id, f.date, d.total_vehicles,
           CASE WHEN f.date - 7 >= DATE '2025-01-01' THEN p.total_vehicles END AS previous_vehicles
    FROM frame f
    LEFT JOIN daily d ON d.zone_id = f.zone_id AND d.date = f.date
    LEFT JOIN daily p ON p.zone_id = f.zone_id AND p.date = f.date - 7
)
SELECT zone_id, date, total_vehicles, previous_vehicles,
       CASE WHEN previous_vehicles IS NULL OR previous_vehicles = 0 THEN 0.0
            ELSE (coalesce(total_vehicles, 0) - previous_vehicles) / previous_vehicles::DOUBLE END AS vehicle_growth
FROM cur ORDER BY zone_id, date
