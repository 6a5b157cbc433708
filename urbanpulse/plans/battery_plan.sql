-- Days until each sensor's battery turns critical, by a line through its levels since the last change.
WITH daily AS (
    SELECT sensor_id, CAST("timestamp" AS DATE) AS date, avg(battery_level) AS level
    FROM (SELECT DISTINCT sensor_id, "timestamp", battery_level FROM sensor_readings)
    WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND battery_level IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, round(level - lag(level) OVER (PARTITION BY sensor_id ORDER BY date), 9) >= 20 AS changed
    FROM daily
), sensors AS (
    SELECT sensor_id, max(date) FILTER (changed) AS changed_on, max(date) AS last_date
    FROM steps GROUP BY sensor_id
), lines AS (
    SELECT sensor_id, changed_on, last_date, arg_max(level, date) AS last_level,
           CASE WHEN count(*) > 1 THEN -regr_slope(level, date - last_date) END AS daily_loss,
           regr_intercept(level, date - last_date) AS level_now
    FROM daily JOIN sensors USING (sensor_id)
    WHERE changed_on IS NULL OR date >= changed_on
    GROUP BY ALL
)
SELECT sensor_id, changed_on, last_date, last_level, daily_loss,
       CASE WHEN daily_loss >= 0.001 THEN greatest((level_now - 25) / daily_loss, 0) END AS days_left
FROM lines
