-- Roster coverage.
SELECT v.vehicle_id, coalesce(c.n, 0) > 0 AS found, coalesce(c.n, 0) AS record_count
FROM vehicle_roster v LEFT JOIN (SELECT VEHICLE_ID, count(*) AS n FROM breadcrumb_readings GROUP BY 1) c
  ON v.vehicle_id = c.VEHICLE_ID
