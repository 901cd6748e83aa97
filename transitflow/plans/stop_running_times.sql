-- Running times between successive visits of a trip to stop locations.
WITH
fr AS (
  SELECT EVENT_NO_TRIP AS trip_id, seq, VEHICLE_ID AS vehicle_id, OPD_DATE AS opd_date
  FROM breadcrumb_readings
  QUALIFY row_number() OVER (PARTITION BY EVENT_NO_TRIP ORDER BY seq) = 1),
tr AS (
  SELECT trip_id, 0::BIGINT AS route_id, vehicle_id, CASE WHEN isodow(sd) <= 5 THEN 'Weekday' WHEN isodow(sd) = 6 THEN 'Saturday' WHEN isodow(sd) = 7 THEN 'Sunday' END AS service_key,
         'NotDefined' AS direction, sd AS service_date
  FROM (SELECT *, try_strptime(opd_date, '%d%b%Y:%H:%M:%S')::DATE AS sd FROM fr)
  WHERE trip_id IS NOT NULL),
st AS (
  SELECT seq, vehicle_number, trip_id,
         CAST(sd AS TIMESTAMP) + to_seconds(stop_time) AS stop_time,
         CAST(sd AS TIMESTAMP) + to_seconds(leave_time) AS leave_time,
         CAST(sd AS TIMESTAMP) + to_seconds(arrive_time) AS arrive_time,
         route_number AS route_id,
         CASE WHEN direction = 1 THEN 'Out' WHEN direction = 0 THEN 'Back' END AS direction,
         CASE WHEN service_key = 'W' THEN 'Weekday' WHEN service_key = 'S' THEN 'Saturday'
              WHEN service_key = 'U' THEN 'Sunday' END AS service_key,
         maximum_speed, train_mileage, dwell, location_id, door, lift, ons, offs, estimated_load,
         sd AS service_date
  FROM (SELECT *, try_strptime("timestamp", '%d%b%Y:%H:%M:%S')::DATE AS sd FROM stop_events)
  WHERE trip_id IS DISTINCT FROM 1),
ls AS (
  SELECT trip_id, route_id AS s_route, direction AS s_direction
  FROM st WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC) = 1),
et AS (
  SELECT t.trip_id,
         CASE WHEN ls.trip_id IS NOT NULL THEN ls.s_route ELSE t.route_id END AS route_id,
         t.vehicle_id, t.service_key,
         CASE WHEN ls.trip_id IS NOT NULL THEN ls.s_direction ELSE t.direction END AS direction,
         t.service_date
  FROM tr t LEFT JOIN ls ON t.trip_id = ls.trip_id),
visits AS (
  SELECT trip_id, location_id, service_date, min(stop_time) AS visit_time
  FROM st WHERE location_id IS NOT NULL AND stop_time IS NOT NULL AND trip_id IN (SELECT trip_id FROM tr)
  GROUP BY ALL),
runs AS (
  SELECT trip_id, location_id AS from_location, lead(location_id) OVER w AS to_location,
         date_diff('second', visit_time, lead(visit_time) OVER w) AS seconds
  FROM visits WINDOW w AS (PARTITION BY trip_id, service_date ORDER BY visit_time, location_id))
SELECT from_location, to_location, service_key, count(*) AS runs, median(seconds) AS median_seconds,
       list_sort(list(seconds))[CAST((9 * count(*) + 9) // 10 AS BIGINT)] AS slow_seconds
FROM runs JOIN et USING (trip_id) WHERE to_location IS NOT NULL
GROUP BY from_location, to_location, service_key
