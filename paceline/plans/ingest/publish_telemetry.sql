WITH stamped AS (SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS stamp FROM published_rows),
mapped AS (
    SELECT *, list_filter(header, lambda h, i: list_position(header, h) = i) AS names FROM stamped
)
SELECT upload_id, row_no, stamp, device_key, device_key || ':' || stamp AS partition_key,
       json_object('timestamp', stamp,
                   'data', map(names, list_transform(names,
                               lambda h: nullif(cells[len(header) + 1 - list_position(list_reverse(header), h)], ''))),
                   'device_id', device_key)::VARCHAR AS payload,
       texts[1] AS device_text, texts[2] AS speed_text, texts[3] AS power_text, texts[4] AS elevation_text
FROM mapped
