WITH senders AS (
    SELECT device_id, count(DISTINCT reading_id) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT ts::DATE) AS days
    FROM readings WHERE device_id IS NOT NULL GROUP BY device_id
), registered AS (
    SELECT device_id, count(*) AS entries, min(threshold_speed) AS lowest
    FROM static_threshold_data WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT device_id,
       CASE WHEN entries IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'silent'
            WHEN lowest IS NULL THEN 'no_threshold' ELSE 'covered' END AS status,
       coalesce(n, 0) AS readings, coalesce(entries, 0) AS registry_rows, first_ts, last_ts,
       coalesce(days, 0) AS active_days
FROM senders FULL JOIN registered USING (device_id)
