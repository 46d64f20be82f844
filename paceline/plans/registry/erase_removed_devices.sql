WITH texts AS (
    SELECT 'telemetry_uploads' AS table_name, texts[1] AS t FROM telemetry_rows
    UNION ALL
    SELECT 'stream_records', CASE WHEN readable THEN device_text ELSE split_part(partition_key, ':', 1) END
    FROM decoded_records
), owners AS (
    SELECT table_name, CASE WHEN regexp_full_match(t, '[\s\v]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[\s\v]*')
               THEN try_cast(regexp_extract(t, '[+-]') || '0' || regexp_extract(t, '^[^0-9.]*([0-9]*)', 1) AS INT)
           END::BIGINT AS device_id
    FROM texts
    UNION ALL SELECT 'readings', device_id FROM readings
    UNION ALL SELECT 'store_items', device_id FROM store_items
    UNION ALL SELECT 'static_threshold_data', device_id FROM static_threshold_data
), wanted AS (
    SELECT device_id, unnest(['telemetry_uploads', 'stream_records', 'readings', 'store_items', 'static_threshold_data'])
           AS table_name
    FROM last_changes WHERE change_type = 'remove'
)
SELECT w.device_id, w.table_name, count(o.device_id) AS rows_erased
FROM wanted w LEFT JOIN owners o ON o.device_id = w.device_id AND o.table_name = w.table_name GROUP BY ALL
