-- Rejected candidate rows.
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
rej AS (
  SELECT 'trip' AS table_name, seq, 'null_key' AS reason FROM fr WHERE trip_id IS NULL
  UNION ALL
  SELECT 'breadcrumb', seq, 'unknown_trip' FROM breadcrumb_readings
  WHERE EVENT_NO_TRIP IS NOT NULL AND EVENT_NO_TRIP NOT IN (SELECT trip_id FROM tr)
  UNION ALL
  SELECT 'stop', seq, 'unknown_trip' FROM st WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM tr))
SELECT * FROM rej
