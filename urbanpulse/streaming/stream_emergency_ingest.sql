-- Emergency fact table after the whole feed is ingested: one row per valid emergency_id.
SELECT DISTINCT emergency_id, date, time, zone_id, intersection_id, incident_type, severity,
       response_time_min AS response_time, hospital, ambulance, police, fire_service
FROM emergency_feed
WHERE emergency_id IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
  AND intersection_id IS NOT NULL AND incident_type IS NOT NULL AND severity IS NOT NULL
  AND zone_id IN (SELECT zone_id FROM city_master)
  AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND regexp_full_match(time, '([01][0-9]|2[0-3]):00')
