-- Every record with its raw values and its typed reading.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
                       regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
                   THEN payload::JSON END AS doc
    FROM stream_records
), objects AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc -> 'data') = 'OBJECT' THEN doc END AS envelope
    FROM parsed
), texts AS (
    SELECT * EXCLUDE (envelope), envelope IS NOT NULL AS readable, envelope ->> 'timestamp' AS time_text,
           coalesce(envelope ->> ('$.data."' || chr(65279) || 'Device ID"'), envelope ->> '$.data."Device ID"')
               AS device_text,
           envelope ->> '$.data."Speed (km/h)"' AS speed_text,
           envelope ->> '$.data."Power (watts)"' AS power_text,
           envelope ->> '$.data."Elevation (m)"' AS elevation_text
    FROM objects
), typed AS (
    SELECT *, list_transform([device_text, speed_text, power_text, elevation_text], lambda t:
               CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[\s\v]*')
                    THEN try_cast(regexp_extract(t, '[+-]') || '0' || regexp_extract(t, '^[^0-9.]*([0-9]*)', 1) AS INT)
               END) AS numbers,
           regexp_extract(time_text, '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-]\d\d):(\d\d))?$',
                          ['clock', 'hours', 'minutes']) AS t
    FROM texts
)
SELECT * EXCLUDE (numbers, t),
       try_cast(t.clock AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(t.hours AS INT) * 60 + try_cast(t.hours[1] || t.minutes AS INT), 0)) AS ts,
       numbers[1]::BIGINT AS device_id, numbers[2] AS speed_km_per_h, numbers[3] AS power_watts,
       numbers[4] AS elevation_m
FROM typed
