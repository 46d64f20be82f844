WITH RECURSIVE files AS (
    SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS turn, count(line_no) AS size,
           coalesce(list(device_id) FILTER (device_id IS NOT NULL), []) AS devices,
           upload_id IN (SELECT upload_id FROM registry_rejected_cells) AS invalid,
           count(device_id) > count(DISTINCT device_id)
               OR coalesce(bool_or(device_id IN (SELECT device_id FROM lowest_thresholds)), false) AS clashes
    FROM registry_uploads LEFT JOIN registry_rows USING (upload_id) GROUP BY upload_id, uploaded_at
), turns AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS taken, false AS loaded
    UNION ALL
    SELECT f.turn, CASE WHEN invalid OR clashes OR list_has_any(taken, devices) THEN taken ELSE taken || devices END,
           NOT (invalid OR clashes OR list_has_any(taken, devices))
    FROM turns t JOIN files f ON f.turn = t.turn + 1
)
SELECT upload_id, CASE WHEN invalid THEN 'invalid' WHEN loaded THEN 'loaded' ELSE 'conflict' END AS outcome,
       CASE WHEN loaded THEN 200 ELSE 500 END AS status_code, CASE WHEN loaded THEN size ELSE 0 END AS rows_inserted
FROM files JOIN turns USING (turn)
