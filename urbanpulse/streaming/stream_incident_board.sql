-- Incidents with the services sent, still awaited, and minutes until the first arrived.
WITH sent AS (
    SELECT DISTINCT dispatch_id, emergency_id, called_at,
           CASE WHEN arrived_at < called_at OR arrived_at < dispatched_at THEN NULL ELSE arrived_at END AS arrived_at
    FROM dispatch_log
), incidents AS (
    SELECT DISTINCT emergency_id, zone_id, incident_type, severity FROM emergency_feed
    WHERE emergency_id IS NOT NULL
)
SELECT emergency_id, zone_id, incident_type, severity, count(dispatch_id) AS dispatches,
       count(dispatch_id) - count(arrived_at) AS awaited, min(arrived_at) AS first_arrival_at,
       date_diff('microsecond', min(called_at), min(arrived_at)) / 6e7 AS minutes_to_help
FROM incidents LEFT JOIN sent USING (emergency_id)
GROUP BY ALL
