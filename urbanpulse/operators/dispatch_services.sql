-- Receiving hospital and dispatched services per incident.
SELECT e.emergency_id, e.zone_id, e.incident_type, h.hospital,
       'Yes' AS ambulance,
       CASE WHEN e.incident_type = 'Medical Emergency' THEN 'No' ELSE 'Yes' END AS police,
       CASE WHEN e.incident_type IN ('Fire', 'Gas Leak', 'Building Collapse', 'Electrical Fault')
            THEN 'Yes' ELSE 'No' END AS fire_service
FROM emergency_feed e LEFT JOIN hospital_map h ON h.zone_id = e.zone_id
