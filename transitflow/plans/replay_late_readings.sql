-- Service dates recomputed on each arrival day.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT ingest_ts::DATE AS ingest_date, count(DISTINCT service_date) AS service_dates
FROM r GROUP BY 1
