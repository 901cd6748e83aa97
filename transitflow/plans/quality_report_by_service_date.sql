-- Row checks per operating day.
WITH
r AS (
  SELECT *,
         try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS service_date,
         CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings)
SELECT service_date, "check", rows_checked, violations, violations = 0 AS passed FROM (
SELECT service_date, 'meters' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE METERS IS NULL OR METERS < 0) AS violations FROM r GROUP BY service_date UNION ALL SELECT service_date, 'longitude_range' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LONGITUDE NOT BETWEEN -180 AND 180) AS violations FROM r GROUP BY service_date UNION ALL SELECT service_date, 'latitude_range' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LATITUDE IS NULL OR GPS_LATITUDE NOT BETWEEN -90 AND 90) AS violations FROM r GROUP BY service_date UNION ALL SELECT service_date, 'gps_present' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL OR GPS_LATITUDE IS NULL) AS violations FROM r GROUP BY service_date UNION ALL SELECT service_date, 'hdop' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE GPS_HDOP > 10) AS violations FROM r GROUP BY service_date UNION ALL SELECT service_date, 'missing_values' AS "check", count(*) AS rows_checked, count(*) FILTER (WHERE EVENT_NO_TRIP IS NULL OR EVENT_NO_STOP IS NULL OR OPD_DATE IS NULL OR VEHICLE_ID IS NULL OR METERS IS NULL OR ACT_TIME IS NULL OR GPS_LONGITUDE IS NULL OR GPS_LATITUDE IS NULL OR GPS_HDOP IS NULL OR GPS_SATELLITES IS NULL) AS violations FROM r GROUP BY service_date
UNION ALL SELECT service_date, 'duplicate_rows', sum(n), sum(n) - count(*) FROM (
  SELECT service_date, count(*) AS n FROM r GROUP BY service_date, EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES) GROUP BY service_date)
