-- Rows stored per table and date by the load from landed files, plus rejected files.
WITH
scan AS (
  SELECT ingest_date, file_name, position::INTEGER AS position, CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS EVENT_NO_TRIP, CASE WHEN try(json_type(data, '$.EVENT_NO_STOP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_STOP')::BIGINT END AS EVENT_NO_STOP, CASE WHEN try(json_type(data, '$.OPD_DATE')) = 'VARCHAR' THEN data ->> '$.OPD_DATE' END AS OPD_DATE, CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS VEHICLE_ID, CASE WHEN try(json_type(data, '$.METERS')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.METERS')::BIGINT END AS METERS, CASE WHEN try(json_type(data, '$.ACT_TIME')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.ACT_TIME')::BIGINT END AS ACT_TIME, CASE WHEN try(json_type(data, '$.GPS_LONGITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LONGITUDE')::DOUBLE END AS GPS_LONGITUDE, CASE WHEN try(json_type(data, '$.GPS_LATITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LATITUDE')::DOUBLE END AS GPS_LATITUDE, CASE WHEN try(json_type(data, '$.GPS_HDOP')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_HDOP')::DOUBLE END AS GPS_HDOP, CASE WHEN try(json_type(data, '$.GPS_SATELLITES')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_SATELLITES')::DOUBLE END AS GPS_SATELLITES
  FROM (
    SELECT ingest_date, file_name, position, json_extract(content, '$[' || position || ']') AS data
    FROM (
      SELECT ingest_date, file_name, content, unnest(range(json_array_length(content)::BIGINT)) AS position
      FROM breadcrumb_files
      WHERE json_valid(content) AND try(json_type(content)) = 'ARRAY'))),
file_readings AS (
  SELECT row_number() OVER (ORDER BY ingest_date, file_name, position) AS seq,
         ingest_date::TIMESTAMP AS ingest_ts, EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES
  FROM scan),
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM file_readings),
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
  FROM file_readings
  QUALIFY row_number() OVER (PARTITION BY EVENT_NO_TRIP ORDER BY seq) = 1),
tr AS (
  SELECT trip_id, 0::BIGINT AS route_id, vehicle_id, CASE WHEN isodow(sd) <= 5 THEN 'Weekday' WHEN isodow(sd) = 6 THEN 'Saturday' WHEN isodow(sd) = 7 THEN 'Sunday' END AS service_key,
         'NotDefined' AS direction, sd AS service_date
  FROM (SELECT *, try_strptime(opd_date, '%d%b%Y:%H:%M:%S')::DATE AS sd FROM fr)
  WHERE trip_id IS NOT NULL)
SELECT 'trip' AS table_name, service_date, count(*) AS rows FROM tr GROUP BY service_date
UNION ALL
SELECT 'breadcrumb', service_date, count(*) FROM bc GROUP BY service_date
UNION ALL
SELECT 'trip_rejected', try_strptime(opd_date, '%d%b%Y:%H:%M:%S')::DATE, count(*) FROM fr WHERE trip_id IS NULL GROUP BY 2
UNION ALL
SELECT 'file_rejected', ingest_date, count(*) FROM breadcrumb_files
WHERE NOT (json_valid(content) AND coalesce(try(json_type(content)), '') = 'ARRAY') GROUP BY 2
