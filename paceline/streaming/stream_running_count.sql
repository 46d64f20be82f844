SELECT (SELECT count(*) FROM stream_records) AS records_read, count(ts) AS rows_written FROM classified_records
