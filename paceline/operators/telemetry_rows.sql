-- The data rows of telemetry uploads, with their first non-blank cell and the cells under the usual headers.
SELECT upload_id, uploaded_at, line_no, cells, header,
       list_filter(cells[1:len(header)], lambda c: regexp_matches(c, '[^\pZ\t-\r\x{85}]'))[1] AS device_key,
       list_transform(['Device ID', 'Speed (km/h)', 'Power (watts)', 'Elevation (m)'],
                      lambda h: nullif(cells[len(header) + 1 - list_position(list_reverse(header), h)], '')) AS texts
FROM upload_lines WHERE source = 'telemetry' AND line_no > 1 AND line <> ''
