-- Missing values per field.
SELECT 'EVENT_NO_TRIP' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE EVENT_NO_TRIP IS NULL) AS violations, count(*) FILTER (WHERE EVENT_NO_TRIP IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'EVENT_NO_STOP' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE EVENT_NO_STOP IS NULL) AS violations, count(*) FILTER (WHERE EVENT_NO_STOP IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'OPD_DATE' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE OPD_DATE IS NULL) AS violations, count(*) FILTER (WHERE OPD_DATE IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'VEHICLE_ID' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE VEHICLE_ID IS NULL) AS violations, count(*) FILTER (WHERE VEHICLE_ID IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'METERS' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE METERS IS NULL) AS violations, count(*) FILTER (WHERE METERS IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'ACT_TIME' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE ACT_TIME IS NULL) AS violations, count(*) FILTER (WHERE ACT_TIME IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'GPS_LONGITUDE' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL) AS violations, count(*) FILTER (WHERE GPS_LONGITUDE IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'GPS_LATITUDE' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE GPS_LATITUDE IS NULL) AS violations, count(*) FILTER (WHERE GPS_LATITUDE IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'GPS_HDOP' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE GPS_HDOP IS NULL) AS violations, count(*) FILTER (WHERE GPS_HDOP IS NULL) = 0 AS passed FROM breadcrumb_readings UNION ALL SELECT 'GPS_SATELLITES' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE GPS_SATELLITES IS NULL) AS violations, count(*) FILTER (WHERE GPS_SATELLITES IS NULL) = 0 AS passed FROM breadcrumb_readings
