-- Ride events that occur on two or more rows.
SELECT ride_id, is_start, count(*) AS copies FROM ride_events GROUP BY ALL HAVING count(*) >= 2
