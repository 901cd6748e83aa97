-- Legacy speeds: differences within trips, then one fill over the whole order.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings),
d AS (
  SELECT *, METERS - lag(METERS) OVER w AS dm, ACT_TIME - lag(ACT_TIME) OVER w AS dt
  FROM r WINDOW w AS (PARTITION BY EVENT_NO_TRIP ORDER BY tstamp NULLS LAST, VEHICLE_ID NULLS LAST, seq)),
ref AS (
  SELECT seq, CASE WHEN EVENT_NO_TRIP IS NULL THEN NULL
                   WHEN dt <> 0 THEN dm::DOUBLE / dt
                   WHEN dm > 0 THEN 'Infinity'::DOUBLE
                   WHEN dm < 0 THEN '-Infinity'::DOUBLE END AS raw,
         EVENT_NO_TRIP, tstamp, VEHICLE_ID
  FROM d)
SELECT seq, CASE WHEN f < 0 THEN 0.0 ELSE f END AS speed
FROM (SELECT seq, first_value(raw IGNORE NULLS) OVER (
        ORDER BY EVENT_NO_TRIP NULLS LAST, tstamp NULLS LAST, VEHICLE_ID NULLS LAST, seq
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS f
      FROM ref)
