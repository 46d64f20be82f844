WITH usual AS (SELECT ['Device ID', 'Speed (km/h)', 'Power (watts)', 'Elevation (m)'] AS names),
headers AS (SELECT upload_id, header FROM upload_lines WHERE source = 'telemetry' AND line_no = 1),
counts AS (
    SELECT upload_id, count(*) AS data_rows, count(*) FILTER (len(cells) < len(header)) AS short_rows,
           count(*) FILTER (len(cells) > len(header)) AS long_rows, count(*) FILTER (device_key IS NULL) AS blank_rows
    FROM telemetry_rows GROUP BY upload_id
)
SELECT upload_id, starts_with(csv_text, chr(65279)) AS has_mark,
       coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(header, n)), '|'), '')
           AS missing_headers,
       len(list_filter(header, lambda h: NOT list_contains(names, h))) AS extra_columns,
       coalesce(data_rows, 0) AS data_rows, coalesce(short_rows, 0) AS short_rows,
       coalesce(long_rows, 0) AS long_rows, coalesce(blank_rows, 0) AS blank_rows
FROM telemetry_uploads JOIN headers USING (upload_id) LEFT JOIN counts USING (upload_id), usual
