-- Quality report over the distinct decoded messages, plus corrupt messages.
WITH
dec AS (
  SELECT message_id, publish_ts, CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS EVENT_NO_TRIP, CASE WHEN try(json_type(data, '$.EVENT_NO_STOP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_STOP')::BIGINT END AS EVENT_NO_STOP, CASE WHEN try(json_type(data, '$.OPD_DATE')) = 'VARCHAR' THEN data ->> '$.OPD_DATE' END AS OPD_DATE, CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS VEHICLE_ID, CASE WHEN try(json_type(data, '$.METERS')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.METERS')::BIGINT END AS METERS, CASE WHEN try(json_type(data, '$.ACT_TIME')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.ACT_TIME')::BIGINT END AS ACT_TIME, CASE WHEN try(json_type(data, '$.GPS_LONGITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LONGITUDE')::DOUBLE END AS GPS_LONGITUDE, CASE WHEN try(json_type(data, '$.GPS_LATITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LATITUDE')::DOUBLE END AS GPS_LATITUDE, CASE WHEN try(json_type(data, '$.GPS_HDOP')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_HDOP')::DOUBLE END AS GPS_HDOP, CASE WHEN try(json_type(data, '$.GPS_SATELLITES')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_SATELLITES')::DOUBLE END AS GPS_SATELLITES, false AS corrupt
  FROM (SELECT * FROM breadcrumb_messages WHERE json_valid(data) AND ltrim(data) LIKE '{%')
  UNION ALL
  SELECT message_id, publish_ts, NULL AS EVENT_NO_TRIP, NULL AS EVENT_NO_STOP, NULL AS OPD_DATE, NULL AS VEHICLE_ID, NULL AS METERS, NULL AS ACT_TIME, NULL AS GPS_LONGITUDE, NULL AS GPS_LATITUDE, NULL AS GPS_HDOP, NULL AS GPS_SATELLITES, true
  FROM breadcrumb_messages WHERE NOT (json_valid(data) AND ltrim(data) LIKE '{%')),
msg_readings AS (
  SELECT row_number() OVER (ORDER BY publish_ts, message_id) AS seq, publish_ts AS ingest_ts, EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES
  FROM (SELECT DISTINCT * FROM dec) WHERE NOT corrupt)
SELECT "check", rows_checked, violations, violations = 0 AS passed FROM (
SELECT 'meters' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE METERS IS NULL OR METERS < 0) AS violations FROM msg_readings UNION ALL SELECT 'longitude_range' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LONGITUDE NOT BETWEEN -180 AND 180) AS violations FROM msg_readings UNION ALL SELECT 'latitude_range' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LATITUDE IS NULL OR GPS_LATITUDE NOT BETWEEN -90 AND 90) AS violations FROM msg_readings UNION ALL SELECT 'gps_present' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LATITUDE IS NULL) AS violations FROM msg_readings UNION ALL SELECT 'hdop' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_HDOP > 10) AS violations FROM msg_readings UNION ALL SELECT 'missing_values' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE EVENT_NO_TRIP IS NULL OR EVENT_NO_STOP IS NULL OR OPD_DATE IS NULL OR VEHICLE_ID IS NULL OR METERS IS NULL OR ACT_TIME IS NULL OR GPS_LONGITUDE IS NULL OR GPS_LATITUDE IS NULL OR GPS_HDOP IS NULL OR GPS_SATELLITES IS NULL) AS violations FROM msg_readings
UNION ALL SELECT 'duplicate_rows', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES FROM msg_readings)) FROM msg_readings
UNION ALL SELECT 'vehicle_event_ids', count(*), count(*) FILTER (WHERE NOT ok) FROM (
  SELECT count(EVENT_NO_TRIP) > 0 AND count(EVENT_NO_STOP) > 0 AS ok FROM msg_readings GROUP BY VEHICLE_ID)
UNION ALL SELECT 'single_service_date', count(*), count(*) FILTER (WHERE n > 1) FROM (
  SELECT count(DISTINCT OPD_DATE) AS n FROM msg_readings GROUP BY VEHICLE_ID, ingest_ts::DATE))
UNION ALL
SELECT 'corrupt', count(DISTINCT message_id), count(DISTINCT message_id) FILTER (WHERE corrupt),
       count(DISTINCT message_id) FILTER (WHERE corrupt) = 0
FROM dec
