-- Incidents answered within the target time of their severity, per zone.
WITH target(severity, minutes) AS (VALUES ('Critical', 8), ('High', 10), ('Medium', 15), ('Low', 20)),
incident AS (SELECT DISTINCT ON (emergency_id) * FROM emergency_feed)
SELECT c.zone_id, c.zone, t.severity, count(*) AS incidents,
       count(e.response_time_min) AS timed_incidents,
       count(*) FILTER (e.response_time_min <= t.minutes) AS within_target,
       100.0::DOUBLE * count(*) FILTER (e.response_time_min <= t.minutes)
           / nullif(count(e.response_time_min), 0) AS within_target_pct
FROM incident e JOIN city_master c USING (zone_id)
JOIN target t ON lower(trim(e.severity)) = lower(t.severity)
GROUP BY c.zone_id, c.zone, t.severity
