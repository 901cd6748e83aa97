-- Event time of every reading.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT seq, tstamp FROM r
