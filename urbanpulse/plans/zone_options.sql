-- Zone choices after 'All Zones', with the 2025 calendar bounds.
SELECT 0 AS position, 0::BIGINT AS zone_id, 'All Zones' AS zone,
       DATE '2025-01-01' AS first_date, DATE '2025-12-31' AS last_date
UNION ALL
SELECT (row_number() OVER (ORDER BY zone_id))::INTEGER, zone_id, zone,
       DATE '2025-01-01', DATE '2025-12-31'
FROM city_master
ORDER BY position
