-- Observations, accidents, mean speed and accident rate per weather label as written.
SELECT weather,
       count(*) AS total_traffic_observations,
       coalesce(sum(accidents), 0)::BIGINT AS total_accidents,
       round(avg(average_speed)::VARCHAR::DECIMAL(38,18), 1)::DOUBLE AS avg_speed_kmph,
       round((100.0 * coalesce(sum(accidents), 0) / count(*))::VARCHAR::DECIMAL(38,18), 4)::DOUBLE
           AS accident_rate_pct
FROM traffic_feed
GROUP BY weather
ORDER BY accident_rate_pct DESC, weather NULLS FIRST
