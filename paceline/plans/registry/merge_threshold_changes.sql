SELECT device_id, cyclist, threshold_speed, NULL::BIGINT AS change_id
FROM static_threshold_data ANTI JOIN last_changes USING (device_id)
UNION ALL
SELECT device_id, cyclist, threshold_speed, change_id FROM last_changes WHERE change_type <> 'remove'
