-- Traffic and emergency measures per part of the day for clock-labelled slots.
WITH clock AS (
    SELECT printf('%02d:00', h) AS time,
           CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS daypart
    FROM (SELECT unnest(range(0, 24)) AS h)
), parts AS (SELECT DISTINCT daypart FROM clock),
     t AS (SELECT c.daypart, sum(vehicle_count)::BIGINT AS total_vehicles,
                  avg(average_speed) AS average_speed,
                  sum(vehicle_count) FILTER (WHERE peak_hour = 'Yes')::BIGINT AS peak_traffic
           FROM traffic_feed JOIN clock c USING (time) GROUP BY c.daypart),
     e AS (SELECT c.daypart, count(*) AS total_emergencies,
                  avg(response_time_min) AS emergency_response_time
           FROM emergency_feed JOIN clock c USING (time) GROUP BY c.daypart)
SELECT p.daypart, t.total_vehicles, t.average_speed, t.peak_traffic, e.total_emergencies,
       e.emergency_response_time
FROM parts p LEFT JOIN t USING (daypart) LEFT JOIN e USING (daypart)
ORDER BY p.daypart
