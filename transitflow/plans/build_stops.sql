-- Stored stop rows.
WITH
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
  WHERE trip_id IS DISTINCT FROM 1)
SELECT * FROM st
