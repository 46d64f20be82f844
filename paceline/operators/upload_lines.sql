-- Every line of every upload, numbered from 1, with its cells and its file's header.
WITH files AS (
    SELECT 'telemetry' AS source, * FROM telemetry_uploads UNION ALL SELECT 'registry', * FROM registry_uploads
), split AS (
    SELECT source, upload_id, uploaded_at, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
           AS lines
    FROM files
), numbered AS (
    SELECT source, upload_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), celled AS (
    SELECT *, CASE WHEN line = '' THEN [] ELSE list_transform(
                  regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) END AS cells
    FROM numbered
)
SELECT *, first_value(cells) OVER (PARTITION BY source, upload_id ORDER BY line_no) AS header FROM celled
