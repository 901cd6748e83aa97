-- Roster coverage over distinct decoded messages.
WITH
dec AS (
  SELECT message_id, publish_ts, CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS EVENT_NO_TRIP, CASE WHEN try(json_type(data, '$.EVENT_NO_STOP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_STOP')::BIGINT END AS EVENT_NO_STOP, CASE WHEN try(json_type(data, '$.OPD_DATE')) = 'VARCHAR' THEN data ->> '$.OPD_DATE' END AS OPD_DATE, CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS VEHICLE_ID, CASE WHEN try(json_type(data, '$.METERS')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.METERS')::BIGINT END AS METERS, CASE WHEN try(json_type(data, '$.ACT_TIME')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.ACT_TIME')::BIGINT END AS ACT_TIME, CASE WHEN try(json_type(data, '$.GPS_LONGITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LONGITUDE')::DOUBLE END AS GPS_LONGITUDE, CASE WHEN try(json_type(data, '$.GPS_LATITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LATITUDE')::DOUBLE END AS GPS_LATITUDE, CASE WHEN try(json_type(data, '$.GPS_HDOP')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_HDOP')::DOUBLE END AS GPS_HDOP, CASE WHEN try(json_type(data, '$.GPS_SATELLITES')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_SATELLITES')::DOUBLE END AS GPS_SATELLITES, false AS corrupt
  FROM (SELECT * FROM breadcrumb_messages WHERE json_valid(data) AND ltrim(data) LIKE '{%')
  UNION ALL
  SELECT message_id, publish_ts, NULL AS EVENT_NO_TRIP, NULL AS EVENT_NO_STOP, NULL AS OPD_DATE, NULL AS VEHICLE_ID, NULL AS METERS, NULL AS ACT_TIME, NULL AS GPS_LONGITUDE, NULL AS GPS_LATITUDE, NULL AS GPS_HDOP, NULL AS GPS_SATELLITES, true
  FROM breadcrumb_messages WHERE NOT (json_valid(data) AND ltrim(data) LIKE '{%'))
SELECT v.vehicle_id, coalesce(c.n, 0) > 0 AS found, coalesce(c.n, 0) AS record_count
FROM vehicle_roster v
LEFT JOIN (SELECT VEHICLE_ID, count(*) AS n
           FROM (SELECT DISTINCT message_id, VEHICLE_ID FROM dec WHERE NOT corrupt) GROUP BY 1) c
  ON v.vehicle_id = c.VEHICLE_ID
