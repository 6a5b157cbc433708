-- Rows of each feed and day that arrived after a row of a later day.
WITH arrival AS (SELECT feed, recorded_at::DATE AS date, arrived_at FROM arrival_log
                 WHERE year(recorded_at) = 2025),
day AS (SELECT feed, date, min(arrived_at) AS first FROM arrival GROUP BY ALL),
judged AS (SELECT a.*, EXISTS (SELECT 1 FROM day d WHERE d.feed = a.feed AND d.date > a.date
                               AND d.first < a.arrived_at) AS late FROM arrival a)
SELECT feed, date, count(*) AS total_rows, count(*) FILTER (late) AS late_rows,
       max(arrived_at::DATE - date) FILTER (late)::INTEGER AS correction_days
FROM judged GROUP BY feed, date
