-- Busiest vehicle.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings),
d AS (
  SELECT *, METERS - lag(METERS) OVER w AS dm, ACT_TIME - lag(ACT_TIME) OVER w AS dt
  FROM r WINDOW w AS (PARTITION BY EVENT_NO_TRIP ORDER BY tstamp NULLS LAST, VEHICLE_ID NULLS LAST, seq)),
rs AS (
  SELECT *, CASE WHEN EVENT_NO_TRIP IS NULL OR dt = 0 THEN NULL ELSE dm::DOUBLE / dt END AS raw_speed
  FROM d),
sp AS (
  SELECT *, CASE WHEN f < 0 THEN 0.0 ELSE f END AS speed
  FROM (SELECT *, first_value(raw_speed IGNORE NULLS) OVER (PARTITION BY EVENT_NO_TRIP ORDER BY tstamp NULLS LAST, VEHICLE_ID NULLS LAST, seq
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS f
        FROM rs)),
bc AS (
  SELECT seq, tstamp, coalesce(GPS_LATITUDE, 0.0) AS latitude, coalesce(GPS_LONGITUDE, 0.0) AS longitude,
         speed, EVENT_NO_TRIP AS trip_id, service_date
  FROM sp),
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
tl AS (
  SELECT 'Breadcrumb' AS record_type, b.seq, b.tstamp AS event_time, t.route_id, b.trip_id, t.vehicle_id,
         b.latitude, b.longitude, b.speed, NULL::DOUBLE AS train_mileage, NULL::INTEGER AS estimated_load
  FROM bc b JOIN et t ON b.trip_id = t.trip_id
  UNION ALL
  SELECT 'Stop', s.seq, s.stop_time, t.route_id, s.trip_id, t.vehicle_id,
         NULL::DOUBLE, NULL::DOUBLE, 0.0::DOUBLE, s.train_mileage, s.estimated_load
  FROM st s JOIN et t ON s.trip_id = t.trip_id),
vtc AS (
  SELECT vehicle_id, count(DISTINCT trip_id) AS trip_count FROM tl WHERE route_id > 1 GROUP BY vehicle_id),
bv AS (
  SELECT vehicle_id, trip_count FROM vtc ORDER BY trip_count DESC, vehicle_id NULLS LAST LIMIT 1)
SELECT * FROM bv
