-- Rows stored per table and service date by the breadcrumb load.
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
  WHERE trip_id IS NOT NULL)
SELECT 'trip' AS table_name, service_date, count(*) AS rows FROM tr GROUP BY service_date
UNION ALL
SELECT 'breadcrumb', service_date, count(*) FROM bc GROUP BY service_date
UNION ALL
SELECT 'trip_rejected', try_strptime(opd_date, '%d%b%Y:%H:%M:%S')::DATE, count(*) FROM fr WHERE trip_id IS NULL GROUP BY 2
