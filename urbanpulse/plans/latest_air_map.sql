-- Zone map layer with AQI on the feed's latest date.
SELECT c.zone_id, c.zone, c.latitude, c.longitude, c.population, c.hospitals, c.police_stations,
       a.aqi, a.aqi_category
FROM city_master c JOIN air_quality_feed a ON a.zone_id = c.zone_id
WHERE a.date = (SELECT max(date) FROM air_quality_feed)
