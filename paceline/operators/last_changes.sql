-- The edit that decides each edited device.
SELECT * FROM threshold_changes WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, change_id DESC) = 1
