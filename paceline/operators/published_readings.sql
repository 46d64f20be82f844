-- The published telemetry rows, typed as their envelopes decode. A device behind a byte-order mark beats the plain one.
WITH texts AS (
    SELECT upload_id, line_no, ts, [coalesce(
               nullif(cells[len(header) + 1 - list_position(list_reverse(header), chr(65279) || 'Device ID')], ''),
               texts[1])] || texts[2:] AS texts
    FROM published_rows
), typed AS (
    SELECT *, list_transform(texts, lambda t:
               CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[\s\v]*')
                    THEN try_cast(regexp_extract(t, '[+-]') || '0' || regexp_extract(t, '^[^0-9.]*([0-9]*)', 1) AS INT)
               END) AS numbers
    FROM texts
)
SELECT upload_id, line_no, ts, numbers[1]::BIGINT AS device_id, numbers[2] AS speed_km_per_h, numbers[3] AS power_watts,
       numbers[4] AS elevation_m
FROM typed
