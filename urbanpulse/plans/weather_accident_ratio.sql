WITH records AS (
  SELECT DISTINCT traffic_id, zone_id, time, lower(trim(weather)) AS label, accidents
  FROM traffic_feed
  WHERE zone_id IS NOT NULL AND accidents IS NOT NULL
    AND lower(trim(weather)) IN ('sunny', 'cloudy', 'rain', 'storm', 'fog')
), strata AS (
  SELECT zone_id, time, upper(left(label, 1)) || substr(label, 2) AS weather,
         CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (accidents > 0) AS DOUBLE) AS a
  FROM records GROUP BY ALL
), pairs AS (
  SELECT w.weather, w.n, w.a, coalesce(s.n, 0) AS m, coalesce(s.a, 0) AS b, w.n + coalesce(s.n, 0) AS total
  FROM strata w LEFT JOIN strata s
    ON s.weather = 'Sunny' AND w.zone_id = s.zone_id AND w.time IS NOT DISTINCT FROM s.time
  WHERE w.weather <> 'Sunny'
), sums AS (
  SELECT weather, CAST(sum(n) AS BIGINT) AS records, CAST(sum(a) AS BIGINT) AS hits,
         sum(a * m / total) AS p, sum(b * n / total) AS q,
         sum((n * m * (a + b) - a * b * total) / (total * total)) AS v
  FROM pairs GROUP BY weather
)
SELECT weather, records, hits, p / nullif(q, 0) AS risk_ratio,
       p / nullif(q, 0) * exp(-1.96 * sqrt(v / nullif(p * q, 0))) AS low,
       p / nullif(q, 0) * exp(1.96 * sqrt(v / nullif(p * q, 0))) AS high
FROM sums
