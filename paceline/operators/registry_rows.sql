-- The data rows of registry uploads, as text and typed.
WITH texts AS (
    SELECT upload_id, line_no, header, list_transform(['Device ID', 'Cyclist', 'Threshold Speed'],
               lambda h: nullif(cells[len(header) + 1 - list_position(list_reverse(header), h)], '')) AS texts
    FROM upload_lines WHERE source = 'registry' AND line_no > 1 AND line <> ''
), typed AS (
    SELECT *, list_transform(texts, lambda t: try_cast(regexp_extract(t, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT))
           AS numbers
    FROM texts
)
SELECT upload_id, line_no, header, texts[1] AS device_text, texts[3] AS threshold_text,
       numbers[1]::BIGINT AS device_id, texts[2] AS cyclist, numbers[3] AS threshold_speed
FROM typed
