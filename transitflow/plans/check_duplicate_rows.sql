-- Duplicate readings.
SELECT 'duplicate_rows' AS "check", count(*) AS rows_checked,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES FROM breadcrumb_readings)) AS violations,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT EVENT_NO_TRIP, EVENT_NO_STOP, OPD_DATE, VEHICLE_ID, METERS, ACT_TIME, GPS_LONGITUDE, GPS_LATITUDE, GPS_HDOP, GPS_SATELLITES FROM breadcrumb_readings)) = 0 AS passed
FROM breadcrumb_readings
