WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT DISTINCT item_id, true, text FROM benchmark
), terms AS (
    SELECT id, is_item, term, count(*) AS tf
    FROM (
        SELECT id, is_item, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM terms WHERE NOT is_item
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * all_documents) // all_terms))) AS impact
    FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
