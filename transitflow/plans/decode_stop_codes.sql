-- Decoded stop codes.
SELECT seq,
       CASE WHEN direction = 1 THEN 'Out' WHEN direction = 0 THEN 'Back' END AS direction,
       CASE WHEN service_key = 'W' THEN 'Weekday' WHEN service_key = 'S' THEN 'Saturday'
            WHEN service_key = 'U' THEN 'Sunday' END AS service_key
FROM stop_events
