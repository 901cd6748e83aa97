-- Checks of the stop feed.
WITH
s AS (
  SELECT *, try_strptime("timestamp", '%d%b%Y:%H:%M:%S')::DATE AS day,
         trip_id IN (SELECT EVENT_NO_TRIP FROM breadcrumb_readings WHERE EVENT_NO_TRIP IS NOT NULL) AS known
  FROM stop_events),
fields AS (SELECT * EXCLUDE (seq, ingest_ts) FROM stop_events),
counts AS (
  SELECT 'missing_values' AS "check", (SELECT count(*) FROM stop_events) AS rows_checked,
         (SELECT count(*) FROM fields WHERE trip_id IS NULL OR "timestamp" IS NULL OR vehicle_number IS NULL OR route_number IS NULL OR direction IS NULL OR service_key IS NULL OR stop_time IS NULL OR leave_time IS NULL OR arrive_time IS NULL OR maximum_speed IS NULL OR train_mileage IS NULL OR dwell IS NULL OR location_id IS NULL OR door IS NULL OR lift IS NULL OR ons IS NULL OR offs IS NULL OR estimated_load IS NULL) AS violations
  UNION ALL SELECT 'duplicate_rows', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fields)) FROM s
  UNION ALL SELECT 'sentinel_trip', count(*), count_if(trip_id = 1) FROM s
  UNION ALL SELECT 'unknown_trip', count(*), count_if(trip_id IS DISTINCT FROM 1 AND known IS NOT TRUE) FROM s
  UNION ALL SELECT 'direction', count(*), count_if((direction IN (0, 1)) IS NOT TRUE) FROM s
  UNION ALL SELECT 'service_key', count(*), count_if((service_key IN ('W', 'S', 'U')) IS NOT TRUE) FROM s
  UNION ALL SELECT 'service_day', count(*), count_if(service_key IN ('W', 'S', 'U')
      AND (service_key = CASE isodow(day) WHEN 6 THEN 'S' WHEN 7 THEN 'U' ELSE 'W' END AND day IS NOT NULL) IS NOT TRUE) FROM s
  UNION ALL SELECT 'time_order', count(*), count_if(arrive_time > stop_time OR stop_time > leave_time OR arrive_time > leave_time) FROM s
  UNION ALL SELECT 'trip_route', count(*), count_if(routes > 1)
  FROM (SELECT count(DISTINCT route_number) AS routes FROM s WHERE trip_id <> 1 GROUP BY trip_id))
SELECT *, violations = 0 AS passed FROM counts
