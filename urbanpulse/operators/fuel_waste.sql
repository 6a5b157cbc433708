-- Expected fuel wasted per traffic row.
SELECT traffic_id, vehicle_count, average_speed, fuel_wasted_liters,
       CASE WHEN vehicle_count IS NOT NULL AND average_speed IS NOT NULL THEN
           round_even((vehicle_count * greatest(0.0, 35.0 - average_speed) * 0.0015)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE
       END AS expected_fuel_liters
FROM traffic_feed
