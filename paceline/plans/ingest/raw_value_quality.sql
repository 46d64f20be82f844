WITH raw AS (
    SELECT arrived_at::DATE AS day, unnest(['device', 'speed', 'power', 'elevation']) AS field,
           unnest([device_text, speed_text, power_text, elevation_text]) AS text,
           unnest([device_id::INT, speed_km_per_h, power_watts, elevation_m]) AS value
    FROM decoded_records WHERE readable
), kinds AS (
    SELECT *, CASE WHEN text IS NULL THEN 'missing' WHEN regexp_full_match(text, '[\pZ\t-\r\x{85}]*') THEN 'blank'
                   WHEN value IS NULL THEN 'junk' WHEN contains(text, '.') THEN 'truncated' ELSE 'whole' END AS kind
    FROM raw
)
SELECT day, field, count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'whole') AS whole, count(*) FILTER (kind = 'truncated') AS truncated,
       count(*) FILTER (kind = 'junk') AS junk, min(value) AS min_value, max(value) AS max_value
FROM kinds GROUP BY day, field
