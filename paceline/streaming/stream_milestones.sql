SELECT milestone, milestone || ' records have been loaded to the store.' AS message
FROM (SELECT unnest(range(100, rows_written + 1, 100)) AS milestone FROM stream_running_count)
