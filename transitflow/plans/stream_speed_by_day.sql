-- Weekday speed summary over the distinct decoded messages.
WITH
dec AS (
  SELECT message_id, publish_ts, CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS EVENT_NO_TRIP, CASE WHEN try(json_type(data, '$.EVENT_NO_STOP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_STOP')::BIGINT END AS EVENT_NO_STOP, CASE WHEN try(json_type(data, '$.OPD_DATE')) = 'VARCHAR' THEN data ->> '$.OPD_DATE' END AS OPD_DATE, CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS VEHICLE_ID, CASE WHEN try(json_type(data, '$.METERS')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.METERS')::BIGINT END AS METERS, CASE WHEN try(json_type(data, '$.ACT_TIME')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.ACT_TIME')::BIGINT END AS ACT_TIME, CASE WHEN try(json_type(data, '$.GPS_LONGITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LONGITUDE')::DOUBLE END AS GPS_LONGITUDE, CASE WHEN try(json_type(data, '$.GPS_LATITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LATITUDE')::DOUBLE END AS GPS_LATITUDE, CASE WHEN try(json_type(data, '$.GPS_HDOP')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_HDOP')::DOUBLE END AS GPS_HDOP, CASE WHEN try(json_type(data, '$.GPS_SATELLITES')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_SATELLITES')::DOUBLE END AS GPS_SATELLITES, false AS corrupt
  FROM (SELECT * FROM breadcrumb_messages WHERE json_valid(data) AND ltrim(data) LIKE '{%')
  UNION ALL
  SELECT message_id, publish_ts, NULL AS EVENT_NO_TRIP, NULL AS EVENT_NO_STOP, NULL AS OPD_DATE, NULL AS VEHICLE_ID, NULL AS METERS, NULL AS ACT_TIME, NULL AS GPS_LONGITUDE, NULL AS GPS_LATITUDE, NULL AS GPS_HDOP, NULL AS GPS_SATELLITES, true
  FROM breadcrumb_messages WHERE NOT (json_valid(data) AND ltrim(data) LIKE '{%')),
msg_readings AS (
  SELECT row_number() OVER (ORDER BY publish_ts, message_id) AS seq, publish_ts AS ingest_ts, EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES
  FROM (SELECT DISTINCT * FROM dec) WHERE NOT corrupt),
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM msg_readings),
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
  FROM sp)
SELECT CASE WHEN isodow(tstamp) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       (isodow(tstamp) - 1)::INTEGER AS day_of_week, avg(speed) AS avg_speed
FROM bc WHERE tstamp IS NOT NULL GROUP BY ALL
