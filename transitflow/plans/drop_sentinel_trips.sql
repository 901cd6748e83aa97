-- Stop events without the placeholder trip.
SELECT seq, trip_id FROM stop_events WHERE trip_id IS DISTINCT FROM 1
