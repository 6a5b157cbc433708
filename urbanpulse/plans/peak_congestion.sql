-- Per zone, the (time slot, intersection) with the highest mean vehicle count.
WITH groups AS (
    SELECT t.zone_id, t.time, t.intersection_id,
           avg(t.vehicle_count) AS mean_vehicles, avg(t.average_speed) AS mean_speed
    FROM traffic_feed t JOIN city_master c ON t.zone_id = c.zone_id
    WHERE t.intersection_id IS NOT NULL
    GROUP BY t.zone_id, t.time, t.intersection_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id
                                 ORDER BY mean_vehicles DESC NULLS LAST, time, intersection_id) AS rn
    FROM groups
)
SELECT r.zone_id, c.zone, r.time AS peak_time_slot, r.intersection_id,
       round(r.mean_vehicles::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_vehicle_volume,
       round(r.mean_speed::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_speed_kmph
FROM ranked r JOIN city_master c ON r.zone_id = c.zone_id
WHERE r.rn = 1
ORDER BY avg_vehicle_volume DESC NULLS LAST, r.zone_id
