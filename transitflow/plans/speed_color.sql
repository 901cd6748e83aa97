-- Colour-ramp colour of every breadcrumb speed.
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
SELECT seq, speed, floor(CASE WHEN speed <= 0 THEN 244 WHEN speed <= 4 THEN 244 + (speed - 0) * (244 - 244) / (4.0) WHEN speed <= 7 THEN 244 + (speed - 4) * (209 - 244) / (3.0) WHEN speed <= 10 THEN 209 + (speed - 7) * (245 - 209) / (3.0) WHEN speed <= 15 THEN 245 + (speed - 10) * (249 - 245) / (5.0) WHEN speed <= 20 THEN 249 + (speed - 15) * (4 - 249) / (5.0) ELSE 4 END + 0.5)::INTEGER AS r, floor(CASE WHEN speed <= 0 THEN 32 WHEN speed <= 4 THEN 32 + (speed - 0) * (32 - 32) / (4.0) WHEN speed <= 7 THEN 32 + (speed - 4) * (83 - 32) / (3.0) WHEN speed <= 10 THEN 83 + (speed - 7) * (183 - 83) / (3.0) WHEN speed <= 15 THEN 183 + (speed - 10) * (249 - 183) / (5.0) WHEN speed <= 20 THEN 249 + (speed - 15) * (244 - 249) / (5.0) ELSE 244 END + 0.5)::INTEGER AS g, floor(CASE WHEN speed <= 0 THEN 4 WHEN speed <= 4 THEN 4 + (speed - 0) * (4 - 4) / (4.0) WHEN speed <= 7 THEN 4 + (speed - 4) * (4 - 4) / (3.0) WHEN speed <= 10 THEN 4 + (speed - 7) * (121 - 4) / (3.0) WHEN speed <= 15 THEN 121 + (speed - 10) * (71 - 121) / (5.0) WHEN speed <= 20 THEN 71 + (speed - 15) * (32 - 71) / (5.0) ELSE 32 END + 0.5)::INTEGER AS b FROM bc WHERE speed IS NOT NULL
