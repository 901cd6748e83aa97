-- Late arrivals per service date.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT service_date, count(*) AS readings,
       count(*) FILTER (WHERE epoch(ingest_ts) - epoch(tstamp) > 3600) AS late,
       max(epoch(ingest_ts) - epoch(tstamp))::DOUBLE AS max_delay_seconds
FROM r GROUP BY service_date
