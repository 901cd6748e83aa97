-- Trip table from breadcrumbs.
WITH
fr AS (
  SELECT EVENT_NO_TRIP AS trip_id, seq, VEHICLE_ID AS vehicle_id, OPD_DATE AS opd_date
  FROM breadcrumb_readings
  QUALIFY row_number() OVER (PARTITION BY EVENT_NO_TRIP ORDER BY seq) = 1),
tr AS (
  SELECT trip_id, 0::BIGINT AS route_id, vehicle_id, CASE WHEN isodow(sd) <= 5 THEN 'Weekday' WHEN isodow(sd) = 6 THEN 'Saturday' WHEN isodow(sd) = 7 THEN 'Sunday' END AS service_key,
         'NotDefined' AS direction, sd AS service_date
  FROM (SELECT *, try_strptime(opd_date, '%d%b%Y:%H:%M:%S')::DATE AS sd FROM fr)
  WHERE trip_id IS NOT NULL)
SELECT * FROM tr
