-- Every ride event, unchanged.
SELECT ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id FROM ride_events
