-- Speed at an incident's intersection against the same slot on other dates.
WITH slots AS (
    SELECT intersection_id, date, time, avg(average_speed) AS speed
    FROM (SELECT DISTINCT traffic_id, intersection_id, date, time, average_speed FROM traffic_feed)
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):00')
      AND intersection_id IS NOT NULL AND average_speed IS NOT NULL
    GROUP BY ALL
), incidents AS (
    SELECT DISTINCT emergency_id, incident_type, intersection_id, date, time FROM emergency_feed
    WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):00')
), latest AS (
    SELECT i.emergency_id, i.incident_type, s.intersection_id, s.date, s.time, s.speed
    FROM incidents i JOIN slots s
      ON s.intersection_id = i.intersection_id AND s.date = i.date AND s.time <= i.time
    QUALIFY row_number() OVER (PARTITION BY i.emergency_id ORDER BY s.time DESC) = 1
), compared AS (
    SELECT l.emergency_id, l.incident_type, l.speed, avg(o.speed) AS usual
    FROM latest l JOIN slots o
      ON o.intersection_id = l.intersection_id AND o.time = l.time AND o.date <> l.date
    GROUP BY ALL
)
SELECT incident_type, count(*) AS incidents, avg(speed) AS speed_during, avg(usual) AS usual_speed,
       CASE WHEN avg(usual) <> 0 THEN 100.0 * (avg(usual) - avg(speed)) / avg(usual) END
           AS slowdown_pct
FROM compared GROUP BY incident_type
