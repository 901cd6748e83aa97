-- Gaps of over half an hour between the messages of a vehicle.
WITH
clock AS (SELECT max(publish_ts) AS now FROM breadcrumb_messages),
heard AS (
  SELECT DISTINCT message_id, publish_ts,
         CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS vehicle_id,
         CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS trip_id
  FROM breadcrumb_messages WHERE json_valid(data) AND ltrim(data) LIKE '{%'),
gaps AS (
  SELECT *, lead(publish_ts) OVER (PARTITION BY vehicle_id ORDER BY publish_ts, message_id) AS heard_again
  FROM heard WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, publish_ts AS last_heard, trip_id, heard_again
FROM gaps, clock
WHERE coalesce(heard_again, now) > publish_ts + INTERVAL 1800 SECOND
