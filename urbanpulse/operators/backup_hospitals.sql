WITH places AS (
  SELECT c.zone_id, h.hospital, h.zone_id IS NOT NULL AS has, radians(latitude) AS lat,
         radians(CASE longitude WHEN -180 THEN 180 ELSE longitude END) AS lon
  FROM city_master c LEFT JOIN hospital_map h USING (zone_id)
), pairs AS (
  SELECT a.zone_id, b.zone_id AS other, b.hospital,
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
  FROM places a JOIN places b ON b.has AND a.zone_id <> b.zone_id
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY km, other) = 1
)
SELECT p.zone_id, p.hospital, b.other AS backup_zone_id, b.hospital AS backup_hospital, b.km AS distance_km
FROM places p LEFT JOIN best b USING (zone_id)
