WITH daily AS (
  SELECT sensor_id, sensor_type, CAST(timestamp AS DATE) AS date, avg(reading) AS level
  FROM (SELECT DISTINCT sensor_id, sensor_type, timestamp, reading FROM sensor_readings)
  WHERE reading IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT sensor_id, sensor_type, date, level - median(level) OVER (PARTITION BY sensor_type, date) AS gap
  FROM daily
), steps AS (
  SELECT *, row_number() OVER o AS k, sum(gap) OVER o AS upto, lead(date) OVER o AS changed_on,
         sum(gap) OVER w AS total, count(*) OVER w AS n, stddev_pop(gap) OVER w AS s,
         min(gap) OVER w AS low, max(gap) OVER w AS high
  FROM gaps
  WINDOW w AS (PARTITION BY sensor_id, sensor_type),
         o AS (PARTITION BY sensor_id, sensor_type ORDER BY date ROWS UNBOUNDED PRECEDING)
), ranked AS (
  SELECT *, abs(upto - k * total / n) AS moved,
         row_number() OVER (PARTITION BY sensor_id, sensor_type
                            ORDER BY round(abs(upto - k * total / n), 9) DESC, k) AS place
  FROM steps WHERE k < n AND low < high
)
SELECT sensor_id, sensor_type, changed_on, (total - upto) / (n - k) - upto / k AS shift,
       moved / (s * sqrt(n)) AS strength, moved / (s * sqrt(n)) > 1.63 AS shifted
FROM ranked WHERE place = 1
