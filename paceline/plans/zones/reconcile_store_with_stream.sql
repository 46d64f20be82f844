WITH expected AS (
    SELECT * FROM classified_records JOIN shard_offsets USING (shard_id)
    WHERE sequence_number <= last_sequence_number AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY sequence_number DESC) = 1
)
SELECT device_id, ts, sequence_number, CASE WHEN s.power_watts IS NULL THEN 'missing' ELSE 'different' END AS problem,
       e.speed_km_per_h, e.power_watts, e.elevation_m
FROM expected e LEFT JOIN store_items s USING (device_id, ts)
WHERE [e.speed_km_per_h, e.power_watts, e.elevation_m] IS DISTINCT FROM [s.speed_km_per_h, s.power_watts, s.elevation_m]
