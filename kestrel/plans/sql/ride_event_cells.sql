-- Event time, event cell with centre, and destination cell of every ride event.
SELECT ride_id, is_start, timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS event_time, event_cell, dest_cell,
       CAST(-74.3::DOUBLE + (event_cell % 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS center_lon, CAST(40.45::DOUBLE + (event_cell // 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS center_lat
FROM (SELECT *, CASE WHEN is_start THEN CASE WHEN coalesce(CAST(start_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(start_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(start_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(start_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END ELSE CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END END AS event_cell, CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END AS dest_cell FROM ride_events)
