-- Incidents per incident type over 2025, all zones.
SELECT incident_type, count(*) AS incidents
FROM emergency_feed WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY incident_type
