WITH objects AS (
    SELECT 'envelope' AS section, sequence_number, arrived_at, doc FROM decoded_records WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT 'data', sequence_number, arrived_at, doc -> 'data' FROM decoded_records WHERE readable
), members AS (
    SELECT section, arrived_at, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS type FROM objects
)
SELECT section, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(type) END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members GROUP BY ALL
