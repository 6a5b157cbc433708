-- Monthly incidents and dispatches per receiving hospital, 2025.
SELECT h.hospital, month(e.date)::INTEGER AS month,
       count(*) AS incidents,
       count(*) FILTER (WHERE e.incident_type <> 'Medical Emergency') AS police_dispatches,
       count(*) FILTER (WHERE e.incident_type IN ('Fire', 'Gas Leak', 'Building Collapse', 'Electrical Fault'))
           AS fire_dispatches,
       count(*) FILTER (WHERE e.severity = 'Critical') AS critical_incidents,
       avg(e.response_time_min) AS avg_response_min
FROM emergency_feed e JOIN hospital_map h ON h.zone_id = e.zone_id
WHERE year(e.date) = 2025
GROUP BY h.hospital, month(e.date) ORDER BY h.hospital, month
