-- Trip and stop ids per vehicle.
SELECT VEHICLE_ID AS vehicle_id, count(*) AS readings, count(EVENT_NO_TRIP) AS trip_ids,
       count(EVENT_NO_STOP) AS stop_ids, count(EVENT_NO_TRIP) > 0 AND count(EVENT_NO_STOP) > 0 AS passed
FROM breadcrumb_readings GROUP BY VEHICLE_ID
