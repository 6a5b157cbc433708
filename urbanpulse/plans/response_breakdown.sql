-- Dispatch delay and travel time per zone and service.
WITH service(name) AS (VALUES ('Ambulance'), ('Police'), ('Fire Service')),
incident AS (SELECT DISTINCT ON (emergency_id) emergency_id, zone_id FROM emergency_feed),
sent AS (SELECT DISTINCT ON (dispatch_id) *,
                coalesce(called_at <= dispatched_at AND dispatched_at <= arrived_at, false) AS timed
         FROM dispatch_log)
SELECT i.zone_id, s.name AS service, count(*) AS dispatches,
       count(*) FILTER (timed) AS timed_dispatches,
       avg(epoch_us(dispatched_at) - epoch_us(called_at)) FILTER (timed) / 6e7 AS avg_dispatch_min,
       avg(epoch_us(arrived_at) - epoch_us(dispatched_at)) FILTER (timed) / 6e7 AS avg_travel_min,
       quantile_disc(epoch_us(arrived_at) - epoch_us(called_at), 0.9) FILTER (timed) / 6e7
           AS p90_response_min
FROM sent d JOIN incident i USING (emergency_id) JOIN service s ON lower(trim(d.service)) = lower(s.name)
GROUP BY i.zone_id, s.name
