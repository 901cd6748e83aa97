-- Longitude check.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT 'longitude_range' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LONGITUDE NOT BETWEEN -180 AND 180) AS violations,
       count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LONGITUDE NOT BETWEEN -180 AND 180) = 0 AS passed
FROM r
