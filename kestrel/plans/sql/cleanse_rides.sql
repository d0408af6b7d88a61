-- Ride events with both points inside the area.
SELECT ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id FROM ride_events
WHERE coalesce(CAST(start_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(start_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(start_lat AS DOUBLE) < 40.95::DOUBLE, false) AND coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false)
