-- Traffic rows of zone-days that reported 'Rain'.
SELECT t.traffic_id, t.date, t.time, t.zone_id, t.intersection_id, t.vehicle_count,
       t.average_speed, t.accidents
FROM traffic_feed t
WHERE EXISTS (SELECT 1 FROM weather_feed w
              WHERE w.date = t.date AND w.zone_id = t.zone_id AND w.weather = 'Rain')
