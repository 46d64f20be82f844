WITH counted AS (
    SELECT * FROM threshold_changes WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT DISTINCT device_id, cyclist, threshold_speed, NULL::TIMESTAMP AS valid_from,
       (SELECT min(changed_at) FROM counted c WHERE c.device_id = s.device_id) AS valid_to, NULL::BIGINT AS change_id
FROM static_threshold_data s WHERE device_id IS NOT NULL
UNION ALL
SELECT device_id, cyclist, threshold_speed, changed_at,
       (SELECT min(changed_at) FROM counted c WHERE c.device_id = e.device_id AND c.changed_at > e.changed_at),
       change_id
FROM counted e WHERE change_type <> 'remove'
