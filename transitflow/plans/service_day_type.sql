-- Service date and day type of every reading.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT seq, service_date, CASE WHEN isodow(service_date) <= 5 THEN 'Weekday' WHEN isodow(service_date) = 6 THEN 'Saturday' WHEN isodow(service_date) = 7 THEN 'Sunday' END AS service_key FROM r
