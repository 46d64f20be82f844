WITH sizes AS (SELECT upload_id, count(*) AS n FROM registry_rows GROUP BY upload_id),
faults AS (
    SELECT upload_id, count(*) AS faults, min({'line_no': line_no, 'column_name': column_name, 'reason': reason}) AS f
    FROM registry_rejected_cells GROUP BY upload_id
)
SELECT upload_id, CASE WHEN faults IS NULL THEN 200 ELSE 500 END AS status_code, coalesce(n, 0) AS data_rows,
       CASE WHEN faults IS NULL THEN coalesce(n, 0) ELSE 0 END AS rows_inserted,
       CASE WHEN faults IS NULL THEN 'Data inserted successfully!'
            ELSE printf('Error inserting data: %s in column ''%s'' of line %d; %d fault(s) in all',
                        replace(f.reason, '_', ' '), f.column_name, f.line_no, faults) END AS body
FROM registry_uploads LEFT JOIN sizes USING (upload_id) LEFT JOIN faults USING (upload_id)
