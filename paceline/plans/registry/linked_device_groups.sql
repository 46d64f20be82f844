WITH RECURSIVE pairs AS (
    SELECT DISTINCT device_id, nullif(lower(trim(cyclist, ' ')), '') AS name
    FROM (SELECT device_id, cyclist FROM static_threshold_data UNION ALL SELECT device_id, cyclist
        FROM threshold_changes)
    WHERE device_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.device_id AS a, b.device_id AS b FROM pairs a JOIN pairs b USING (name)
), reach AS (
    SELECT DISTINCT device_id, device_id AS other FROM pairs
    UNION
    SELECT device_id, b FROM reach JOIN links ON a = other
), members AS (
    SELECT device_id, min(other) AS group_id, count(*) AS devices FROM reach GROUP BY device_id
), names AS (
    SELECT group_id, count(DISTINCT name) AS cyclists FROM members JOIN pairs USING (device_id) GROUP BY group_id
)
SELECT device_id, group_id, devices, cyclists FROM members JOIN names USING (group_id)
