-- Places where at least two trips halted: cells of halts that touch each other, along any chain.
WITH RECURSIVE
r AS (
  SELECT *, CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
  FROM breadcrumb_readings WHERE EVENT_NO_TRIP IS NOT NULL),
d AS (
  SELECT *, METERS - lag(METERS) OVER w AS dm, ACT_TIME - lag(ACT_TIME) OVER w AS dt
  FROM r WINDOW w AS (PARTITION BY EVENT_NO_TRIP ORDER BY tstamp NULLS LAST, VEHICLE_ID NULLS LAST, seq)),
halts AS (
  SELECT EVENT_NO_TRIP AS trip_id, GPS_LATITUDE AS latitude, GPS_LONGITUDE AS longitude,
         CAST(floor(CAST(CAST(GPS_LATITUDE AS VARCHAR) AS DECIMAL(24, 16)) * 2000) AS BIGINT) AS y,
         CAST(floor(CAST(CAST(GPS_LONGITUDE AS VARCHAR) AS DECIMAL(24, 16)) * 2000) AS BIGINT) AS x
  FROM d WHERE dm = 0 AND dt <> 0 AND GPS_LATITUDE BETWEEN -90 AND 90 AND GPS_LONGITUDE BETWEEN -180 AND 180),
cells AS (SELECT y, x FROM halts GROUP BY y, x HAVING count(DISTINCT trip_id) >= 2),
reach AS (
  SELECT y, x, y AS to_y, x AS to_x FROM cells
  UNION
  SELECT reach.y, reach.x, cells.y, cells.x
  FROM reach JOIN cells ON abs(cells.y - reach.to_y) <= 1 AND abs(cells.x - reach.to_x) <= 1),
places AS (SELECT y, x, min((to_y, to_x)) AS first_cell FROM reach GROUP BY y, x)
SELECT first_cell[1] AS lat_cell, first_cell[2] AS lon_cell, count(DISTINCT (y, x)) AS cells, count(*) AS halts,
       count(DISTINCT trip_id) AS trips, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM halts JOIN places USING (y, x) GROUP BY first_cell
