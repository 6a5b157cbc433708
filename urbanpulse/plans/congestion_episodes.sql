WITH records AS (
  SELECT DISTINCT traffic_id, intersection_id, date, time, average_speed
  FROM traffic_feed
  WHERE intersection_id IS NOT NULL AND average_speed IS NOT NULL
    AND time IN ('00:00', '06:00', '08:00', '10:00', '12:00', '14:00', '16:00', '18:00', '20:00', '22:00')
), slots AS (
  SELECT intersection_id, CAST(date || ' ' || time AS TIMESTAMP) AS moment, avg(average_speed) AS speed,
         10 * date_diff('day', DATE '2000-01-01', date)
           + CASE time WHEN '00:00' THEN 0 ELSE CAST(left(time, 2) AS INT) / 2 - 2 END AS place
  FROM records GROUP BY intersection_id, date, time
), runs AS (
  SELECT *, CAST(place AS BIGINT) - row_number() OVER (PARTITION BY intersection_id ORDER BY place) AS run
  FROM slots WHERE speed < 25
)
SELECT intersection_id, min(moment) AS started_at, max(moment) AS last_slot_at, count(*) AS slots,
       min(speed) AS lowest_speed
FROM runs GROUP BY intersection_id, run
