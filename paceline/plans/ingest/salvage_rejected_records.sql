WITH rejected AS (
    SELECT *, regexp_extract(partition_key,
                  '^[^:]*:(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-]\d\d):(\d\d))?$',
                  ['clock', 'hours', 'minutes']) AS t,
           list_transform(['Device ID', 'Speed \(km/h\)', 'Power \(watts\)', 'Elevation \(m\)'], lambda header:
               regexp_extract(payload, '"(?:\\ufeff|\x{FEFF})?' || header || '": ?"([^"]*)"', 1)) AS intact
    FROM decoded_records WHERE ts IS NULL OR device_id IS NULL
), rebuilt AS (
    SELECT sequence_number, readable,
           try_cast(t.clock AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(t.hours AS INT) * 60 + try_cast(t.hours[1] || t.minutes AS INT), 0)) AS ts,
           CASE WHEN readable THEN [device_id::INT, speed_km_per_h, power_watts, elevation_m]
                ELSE list_transform(intact, lambda cell:
                    CASE WHEN regexp_full_match(cell, '[\s\v]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[\s\v]*')
                         THEN try_cast(regexp_extract(cell, '[+-]') || '0'
                                       || regexp_extract(cell, '^[^0-9.]*([0-9]*)', 1) AS INT) END) END AS numbers
    FROM rejected
)
SELECT sequence_number, ts, numbers[1]::BIGINT AS device_id, numbers[2] AS speed_km_per_h, numbers[3] AS power_watts,
       numbers[4] AS elevation_m, CASE WHEN readable THEN 'time' ELSE 'json' END AS repair
FROM rebuilt WHERE ts IS NOT NULL AND numbers[1] IS NOT NULL AND (readable OR numbers[2] IS NOT NULL)
