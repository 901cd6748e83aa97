-- Vehicles within 50 metres and 30 seconds of each other, from all pairs of readings near in time.
WITH places AS (
    SELECT DISTINCT VEHICLE_ID AS vehicle, GPS_LATITUDE AS latitude, GPS_LONGITUDE AS longitude,
        CAST(try_strptime(OPD_DATE, '%d%b%Y:%H:%M:%S')::DATE AS TIMESTAMP) + to_seconds(ACT_TIME) AS tstamp
    FROM breadcrumb_readings
    WHERE VEHICLE_ID IS NOT NULL AND GPS_LATITUDE BETWEEN -90 AND 90 AND GPS_LONGITUDE BETWEEN -180 AND 180
), near AS (
    SELECT a.vehicle AS a, b.vehicle AS b, a.tstamp AS earlier, b.tstamp AS later,
        2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS metres
    FROM places a JOIN places b
        ON b.tstamp BETWEEN a.tstamp AND a.tstamp + INTERVAL 30 SECOND
        AND a.vehicle <> b.vehicle AND (a.tstamp < b.tstamp OR a.vehicle < b.vehicle)
)
SELECT CAST(earlier AS DATE) AS meeting_date, least(a, b) AS vehicle_a, greatest(a, b) AS vehicle_b,
    min(earlier) AS first_time, max(later) AS last_time, round(min(metres), 1) AS closest_m
FROM near WHERE metres <= 50
GROUP BY ALL
