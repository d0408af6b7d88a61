-- Ride rows decoded from valid taxiRides messages.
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
)
SELECT * FROM rides
