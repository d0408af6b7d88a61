-- Popular places over decoded topic rides, as PopularPlace{...} messages.
WITH m AS (
  SELECT "partition", "offset", CAST(value AS VARCHAR) AS txt FROM ride_topic
  WHERE topic = 'taxiRides' AND value IS NOT NULL
), p AS (
  SELECT "partition", "offset",
         TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 1), '') AS BIGINT) AS ride_id, nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 2), '') = 'true' AS is_start,
         TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 3), '') AS BIGINT) AS start_ms, TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 4), '') AS BIGINT) AS end_ms, nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 4), '') IS NULL AS no_end,
         TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 5), '') AS FLOAT) AS start_lon, TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 6), '') AS FLOAT) AS start_lat,
         TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 7), '') AS FLOAT) AS end_lon, TRY_CAST(nullif(regexp_extract(txt, '^(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?$', 8), '') AS FLOAT) AS end_lat
  FROM m WHERE regexp_full_match(txt, '(-?[0-9]+),(true|false),(-?[0-9]+),(-?[0-9]+)?,(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)?,(-?[0-9]+(?:\.[0-9]+)?)?')
), rides AS (
  SELECT "partition", "offset", ride_id, is_start, make_timestamp(start_ms * 1000) AS start_time,
         make_timestamp(end_ms * 1000) AS end_time, start_lon, start_lat, end_lon, end_lat
  FROM p WHERE ride_id IS NOT NULL AND start_ms IS NOT NULL AND (end_ms IS NOT NULL OR no_end)
    AND start_lon IS NOT NULL AND start_lat IS NOT NULL
), e AS (
  SELECT is_start, epoch_ms(CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
         CASE WHEN is_start THEN CASE WHEN coalesce(CAST(start_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(start_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(start_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(start_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END ELSE CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END END AS cell
  FROM rides
), w AS (
  SELECT is_start, cell, t // 300000 * 300000 + 300000 * k AS window_end_ms
  FROM e, (SELECT unnest([1, 2, 3]) AS k) WHERE t IS NOT NULL AND cell IS NOT NULL
), counts AS (SELECT is_start, cell, window_end_ms, count(*) AS n FROM w GROUP BY ALL),
places AS (SELECT CAST(-74.3::DOUBLE + (cell % 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS lon, CAST(40.45::DOUBLE + (cell // 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS lat, window_end_ms, is_start, n FROM counts WHERE n > 30)
SELECT encode(concat('PopularPlace{longitude=', coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(lon AS DOUBLE), 1)) AS FLOAT) = lon THEN printf('%.1f', round_even(CAST(lon AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(lon AS DOUBLE), 2)) AS FLOAT) = lon THEN printf('%.2f', round_even(CAST(lon AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(lon AS DOUBLE), 3)) AS FLOAT) = lon THEN printf('%.3f', round_even(CAST(lon AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(lon AS DOUBLE), 4)) AS FLOAT) = lon THEN printf('%.4f', round_even(CAST(lon AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(lon AS DOUBLE), 5)) AS FLOAT) = lon THEN printf('%.5f', round_even(CAST(lon AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(lon AS DOUBLE), 6)) AS FLOAT) = lon THEN printf('%.6f', round_even(CAST(lon AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(lon AS DOUBLE), 7)) AS FLOAT) = lon THEN printf('%.7f', round_even(CAST(lon AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(lon AS DOUBLE), 8)) AS FLOAT) = lon THEN printf('%.8f', round_even(CAST(lon AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(lon AS DOUBLE), 9)) AS FLOAT) = lon THEN printf('%.9f', round_even(CAST(lon AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(lon AS DOUBLE), 10)) AS FLOAT) = lon THEN printf('%.10f', round_even(CAST(lon AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(lon AS DOUBLE), 11)) AS FLOAT) = lon THEN printf('%.11f', round_even(CAST(lon AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(lon AS DOUBLE), 12)) AS FLOAT) = lon THEN printf('%.12f', round_even(CAST(lon AS DOUBLE), 12)) END), ', latitude=', coalesce(CASE WHEN TRY_CAST(printf('%.1f', round_even(CAST(lat AS DOUBLE), 1)) AS FLOAT) = lat THEN printf('%.1f', round_even(CAST(lat AS DOUBLE), 1)) END, CASE WHEN TRY_CAST(printf('%.2f', round_even(CAST(lat AS DOUBLE), 2)) AS FLOAT) = lat THEN printf('%.2f', round_even(CAST(lat AS DOUBLE), 2)) END, CASE WHEN TRY_CAST(printf('%.3f', round_even(CAST(lat AS DOUBLE), 3)) AS FLOAT) = lat THEN printf('%.3f', round_even(CAST(lat AS DOUBLE), 3)) END, CASE WHEN TRY_CAST(printf('%.4f', round_even(CAST(lat AS DOUBLE), 4)) AS FLOAT) = lat THEN printf('%.4f', round_even(CAST(lat AS DOUBLE), 4)) END, CASE WHEN TRY_CAST(printf('%.5f', round_even(CAST(lat AS DOUBLE), 5)) AS FLOAT) = lat THEN printf('%.5f', round_even(CAST(lat AS DOUBLE), 5)) END, CASE WHEN TRY_CAST(printf('%.6f', round_even(CAST(lat AS DOUBLE), 6)) AS FLOAT) = lat THEN printf('%.6f', round_even(CAST(lat AS DOUBLE), 6)) END, CASE WHEN TRY_CAST(printf('%.7f', round_even(CAST(lat AS DOUBLE), 7)) AS FLOAT) = lat THEN printf('%.7f', round_even(CAST(lat AS DOUBLE), 7)) END, CASE WHEN TRY_CAST(printf('%.8f', round_even(CAST(lat AS DOUBLE), 8)) AS FLOAT) = lat THEN printf('%.8f', round_even(CAST(lat AS DOUBLE), 8)) END, CASE WHEN TRY_CAST(printf('%.9f', round_even(CAST(lat AS DOUBLE), 9)) AS FLOAT) = lat THEN printf('%.9f', round_even(CAST(lat AS DOUBLE), 9)) END, CASE WHEN TRY_CAST(printf('%.10f', round_even(CAST(lat AS DOUBLE), 10)) AS FLOAT) = lat THEN printf('%.10f', round_even(CAST(lat AS DOUBLE), 10)) END, CASE WHEN TRY_CAST(printf('%.11f', round_even(CAST(lat AS DOUBLE), 11)) AS FLOAT) = lat THEN printf('%.11f', round_even(CAST(lat AS DOUBLE), 11)) END, CASE WHEN TRY_CAST(printf('%.12f', round_even(CAST(lat AS DOUBLE), 12)) AS FLOAT) = lat THEN printf('%.12f', round_even(CAST(lat AS DOUBLE), 12)) END),
       ', isStart=', CASE WHEN is_start THEN 'true' ELSE 'false' END, ', processTime=',
       CAST(window_end_ms // 1000 AS VARCHAR), ', count=', CAST(n AS VARCHAR), '}')) AS value
FROM places
