-- Incidents and mean response per incident type and severity over 2025, all zones.
SELECT incident_type, severity, count(*) AS incidents, avg(response_time_min) AS avg_response_min
FROM emergency_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY incident_type, severity
