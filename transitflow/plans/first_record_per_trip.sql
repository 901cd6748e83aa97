-- First-arrived reading per trip id.
WITH
fr AS (
  SELECT EVENT_NO_TRIP AS trip_id, seq, VEHICLE_ID AS vehicle_id, OPD_DATE AS opd_date
  FROM breadcrumb_readings
  QUALIFY row_number() OVER (PARTITION BY EVENT_NO_TRIP ORDER BY seq) = 1)
SELECT * FROM fr
