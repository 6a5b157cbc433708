-- Per zone, the three intersections with the most traffic accidents, with emergency incidents there.
WITH t AS (
    SELECT t.zone_id, t.intersection_id, count(*) AS records,
           coalesce(sum(t.accidents), 0)::BIGINT AS accidents, avg(t.average_speed) AS avg_speed_kmph
    FROM traffic_feed t JOIN city_master c ON c.zone_id = t.zone_id
    WHERE t.intersection_id IS NOT NULL
    GROUP BY t.zone_id, t.intersection_id
), e AS (
    SELECT zone_id, intersection_id, count(*) AS incidents FROM emergency_feed GROUP BY ALL
), ranked AS (
    SELECT t.*, coalesce(e.incidents, 0) AS incidents,
           row_number() OVER (PARTITION BY t.zone_id ORDER BY t.accidents DESC, t.intersection_id) AS rank
    FROM t LEFT JOIN e USING (zone_id, intersection_id)
)
SELECT r.zone_id, c.zone, r.rank::INTEGER AS rank, r.intersection_id, r.records, r.accidents,
       r.accidents * 100.0 / r.records AS accident_rate_pct, r.avg_speed_kmph, r.incidents
FROM ranked r JOIN city_master c ON c.zone_id = r.zone_id
WHERE r.rank <= 3
ORDER BY r.zone_id, r.rank
