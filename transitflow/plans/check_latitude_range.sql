-- Latitude check.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT 'latitude_range' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE GPS_LATITUDE IS NULL OR GPS_LATITUDE NOT BETWEEN -90 AND 90) AS violations,
       count(*) FILTER (WHERE GPS_LATITUDE IS NULL OR GPS_LATITUDE NOT BETWEEN -90 AND 90) = 0 AS passed
FROM r
