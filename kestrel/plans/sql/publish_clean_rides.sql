-- Area-cleansed ride events as CSV text messages.
SELECT encode(concat_ws(',', CAST(ride_id AS VARCHAR), CASE WHEN is_start THEN 'true' ELSE 'false' END, CAST(epoch_ms(start_time) AS VARCHAR), coalesce(CAST(epoch_ms(end_time) AS VARCHAR), ''), coalesce(coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(start_lon AS DOUBLE), 1)) AS FLOAT) = start_lon THEN printf('%.1f', round_even(CAST(start_lon AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(start_lon AS DOUBLE), 2)) AS FLOAT) = start_lon THEN printf('%.2f', round_even(CAST(start_lon AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(start_lon AS DOUBLE), 3)) AS FLOAT) = start_lon THEN printf('%.3f', round_even(CAST(start_lon AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(start_lon AS DOUBLE), 4)) AS FLOAT) = start_lon THEN printf('%.4f', round_even(CAST(start_lon AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(start_lon AS DOUBLE), 5)) AS FLOAT) = start_lon THEN printf('%.5f', round_even(CAST(start_lon AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(start_lon AS DOUBLE), 6)) AS FLOAT) = start_lon THEN printf('%.6f', round_even(CAST(start_lon AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(start_lon AS DOUBLE), 7)) AS FLOAT) = start_lon THEN printf('%.7f', round_even(CAST(start_lon AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(start_lon AS DOUBLE), 8)) AS FLOAT) = start_lon THEN printf('%.8f', round_even(CAST(start_lon AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(start_lon AS DOUBLE), 9)) AS FLOAT) = start_lon THEN printf('%.9f', round_even(CAST(start_lon AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(start_lon AS DOUBLE), 10)) AS FLOAT) = start_lon THEN printf('%.10f', round_even(CAST(start_lon AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(start_lon AS DOUBLE), 11)) AS FLOAT) = start_lon THEN printf('%.11f', round_even(CAST(start_lon AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(start_lon AS DOUBLE), 12)) AS FLOAT) = start_lon THEN printf('%.12f', round_even(CAST(start_lon AS DOUBLE), 12)) END), ''), coalesce(coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(start_lat AS DOUBLE), 1)) AS FLOAT) = start_lat THEN printf('%.1f', round_even(CAST(start_lat AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(start_lat AS DOUBLE), 2)) AS FLOAT) = start_lat THEN printf('%.2f', round_even(CAST(start_lat AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(start_lat AS DOUBLE), 3)) AS FLOAT) = start_lat THEN printf('%.3f', round_even(CAST(start_lat AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(start_lat AS DOUBLE), 4)) AS FLOAT) = start_lat THEN printf('%.4f', round_even(CAST(start_lat AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(start_lat AS DOUBLE), 5)) AS FLOAT) = start_lat THEN printf('%.5f', round_even(CAST(start_lat AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(start_lat AS DOUBLE), 6)) AS FLOAT) = start_lat THEN printf('%.6f', round_even(CAST(start_lat AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(start_lat AS DOUBLE), 7)) AS FLOAT) = start_lat THEN printf('%.7f', round_even(CAST(start_lat AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(start_lat AS DOUBLE), 8)) AS FLOAT) = start_lat THEN printf('%.8f', round_even(CAST(start_lat AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(start_lat AS DOUBLE), 9)) AS FLOAT) = start_lat THEN printf('%.9f', round_even(CAST(start_lat AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(start_lat AS DOUBLE), 10)) AS FLOAT) = start_lat THEN printf('%.10f', round_even(CAST(start_lat AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(start_lat AS DOUBLE), 11)) AS FLOAT) = start_lat THEN printf('%.11f', round_even(CAST(start_lat AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(start_lat AS DOUBLE), 12)) AS FLOAT) = start_lat THEN printf('%.12f', round_even(CAST(start_lat AS DOUBLE), 12)) END), ''), coalesce(coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(end_lon AS DOUBLE), 1)) AS FLOAT) = end_lon THEN printf('%.1f', round_even(CAST(end_lon AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(end_lon AS DOUBLE), 2)) AS FLOAT) = end_lon THEN printf('%.2f', round_even(CAST(end_lon AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(end_lon AS DOUBLE), 3)) AS FLOAT) = end_lon THEN printf('%.3f', round_even(CAST(end_lon AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(end_lon AS DOUBLE), 4)) AS FLOAT) = end_lon THEN printf('%.4f', round_even(CAST(end_lon AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(end_lon AS DOUBLE), 5)) AS FLOAT) = end_lon THEN printf('%.5f', round_even(CAST(end_lon AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(end_lon AS DOUBLE), 6)) AS FLOAT) = end_lon THEN printf('%.6f', round_even(CAST(end_lon AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(end_lon AS DOUBLE), 7)) AS FLOAT) = end_lon THEN printf('%.7f', round_even(CAST(end_lon AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(end_lon AS DOUBLE), 8)) AS FLOAT) = end_lon THEN printf('%.8f', round_even(CAST(end_lon AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(end_lon AS DOUBLE), 9)) AS FLOAT) = end_lon THEN printf('%.9f', round_even(CAST(end_lon AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(end_lon AS DOUBLE), 10)) AS FLOAT) = end_lon THEN printf('%.10f', round_even(CAST(end_lon AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(end_lon AS DOUBLE), 11)) AS FLOAT) = end_lon THEN printf('%.11f', round_even(CAST(end_lon AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(end_lon AS DOUBLE), 12)) AS FLOAT) = end_lon THEN printf('%.12f', round_even(CAST(end_lon AS DOUBLE), 12)) END), ''), coalesce(coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(end_lat AS DOUBLE), 1)) AS FLOAT) = end_lat THEN printf('%.1f', round_even(CAST(end_lat AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(end_lat AS DOUBLE), 2)) AS FLOAT) = end_lat THEN printf('%.2f', round_even(CAST(end_lat AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(end_lat AS DOUBLE), 3)) AS FLOAT) = end_lat THEN printf('%.3f', round_even(CAST(end_lat AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(end_lat AS DOUBLE), 4)) AS FLOAT) = end_lat THEN printf('%.4f', round_even(CAST(end_lat AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(end_lat AS DOUBLE), 5)) AS FLOAT) = end_lat THEN printf('%.5f', round_even(CAST(end_lat AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(end_lat AS DOUBLE), 6)) AS FLOAT) = end_lat THEN printf('%.6f', round_even(CAST(end_lat AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(end_lat AS DOUBLE), 7)) AS FLOAT) = end_lat THEN printf('%.7f', round_even(CAST(end_lat AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(end_lat AS DOUBLE), 8)) AS FLOAT) = end_lat THEN printf('%.8f', round_even(CAST(end_lat AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(end_lat AS DOUBLE), 9)) AS FLOAT) = end_lat THEN printf('%.9f', round_even(CAST(end_lat AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(end_lat AS DOUBLE), 10)) AS FLOAT) = end_lat THEN printf('%.10f', round_even(CAST(end_lat AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(end_lat AS DOUBLE), 11)) AS FLOAT) = end_lat THEN printf('%.11f', round_even(CAST(end_lat AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(end_lat AS DOUBLE), 12)) AS FLOAT) = end_lat THEN printf('%.12f', round_even(CAST(end_lat AS DOUBLE), 12)) END), ''))) AS value FROM ride_events
WHERE coalesce(CAST(start_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(start_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(start_lat AS DOUBLE) < 40.95::DOUBLE, false) AND coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false)
