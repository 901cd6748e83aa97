-- Odometer check.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT 'meters' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE METERS IS NULL OR METERS < 0) AS violations,
       count(*) FILTER (WHERE METERS IS NULL OR METERS < 0) = 0 AS passed
FROM r
