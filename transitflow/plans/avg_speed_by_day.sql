-- Mean speed per weekday of the event time.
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
  FROM sp)
SELECT CASE WHEN isodow(tstamp) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       (isodow(tstamp) - 1)::INTEGER AS day_of_week, avg(speed) AS avg_speed
FROM bc WHERE tstamp IS NOT NULL GROUP BY ALL
