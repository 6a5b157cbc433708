-- Incident counts and response times per zone and severity label, groups above five.
SELECT e.zone_id, c.zone, e.severity,
       count(*) AS total_incidents,
       round(avg(e.response_time_min)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_response_time_min,
       max(e.response_time_min) AS max_response_time_min
FROM emergency_feed e JOIN city_master c ON e.zone_id = c.zone_id
GROUP BY e.zone_id, c.zone, e.severity
HAVING count(*) > 5
ORDER BY e.zone_id,
         CASE e.severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2
                         WHEN 'Low' THEN 3 ELSE 4 END,
         e.severity NULLS LAST
