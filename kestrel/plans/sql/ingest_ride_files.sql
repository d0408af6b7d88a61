-- Valid lines of the raw ride files as ride events.
WITH l AS (SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM ride_files),
f AS (SELECT file_name, string_split(line, ',') AS f FROM l
      WHERE regexp_full_match(line, '-?[0-9]+,(true|false),-?[0-9]+,(-?[0-9]+)?,-?[0-9]+([.][0-9]+)?,-?[0-9]+([.][0-9]+)?,(-?[0-9]+([.][0-9]+)?)?,(-?[0-9]+([.][0-9]+)?)?,-?[0-9]+,-?[0-9]+,-?[0-9]+')),
t AS (SELECT file_name, f, TRY_CAST(f[1] AS BIGINT) AS ride_id, f[2] = 'true' AS is_start, TRY_CAST(f[3] AS BIGINT) AS s, TRY_CAST(nullif(f[4], '') AS BIGINT) AS e,
             TRY_CAST(f[5] AS FLOAT) AS start_lon, TRY_CAST(f[6] AS FLOAT) AS start_lat, TRY_CAST(nullif(f[7], '') AS FLOAT) AS end_lon, TRY_CAST(nullif(f[8], '') AS FLOAT) AS end_lat,
             TRY_CAST(f[9] AS INTEGER) AS passenger_cnt, TRY_CAST(f[10] AS BIGINT) AS taxi_id, TRY_CAST(f[11] AS BIGINT) AS driver_id FROM f)
SELECT file_name, ride_id, is_start, make_timestamp(s * 1000) AS start_time, make_timestamp(e * 1000) AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM t WHERE ride_id IS NOT NULL AND abs(s) <= 9223372036854775 AND (f[4] = '' OR abs(e) <= 9223372036854775) AND start_lon IS NOT NULL AND start_lat IS NOT NULL
  AND (f[7] = '' OR end_lon IS NOT NULL) AND (f[8] = '' OR end_lat IS NOT NULL) AND passenger_cnt IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
