-- Operating days per vehicle and arrival day.
SELECT VEHICLE_ID AS vehicle_id, ingest_ts::DATE AS ingest_date, count(DISTINCT OPD_DATE) AS service_dates,
       count(DISTINCT OPD_DATE) <= 1 AS passed
FROM breadcrumb_readings GROUP BY ALL
