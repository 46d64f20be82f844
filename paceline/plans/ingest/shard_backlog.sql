WITH marked AS (
    SELECT *, count(sequence_number) OVER (PARTITION BY shard_id, date_trunc('minute', arrived_at)) AS in_minute,
           sequence_number IS NOT NULL AND coalesce(sequence_number > last_sequence_number, true) AS is_pending
    FROM stream_records FULL JOIN shard_offsets USING (shard_id)
)
SELECT shard_id, last_sequence_number, count(sequence_number) AS records,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(in_minute) AS peak_per_minute,
       count(*) FILTER (is_pending) AS pending, min(arrived_at) FILTER (is_pending) AS oldest_pending_at
FROM marked GROUP BY shard_id, last_sequence_number
