WITH measured AS (
    SELECT device_id, ts, reading_id, before_us, unnest(['speed', 'power', 'elevation']) AS measure,
           unnest([speed_km_per_h, power_watts, elevation_m]) AS value,
           unnest([good_speed, good_power, good_elevation]) AS good
    FROM placed_readings
), marked AS (
    SELECT *, before_us > 300000000 OR value IS DISTINCT FROM lag(value) OVER w AS breaks
    FROM measured WINDOW w AS (PARTITION BY device_id, measure ORDER BY ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY device_id, measure ORDER BY ts, reading_id) AS run FROM marked
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, measure, run) AS length FROM numbered
)
SELECT device_id, measure, count(*) AS readings, count(*) - count(value) AS missing,
       count(value) - count(good) AS out_of_range,
       coalesce(max(length) FILTER (value IS NULL), 0) AS longest_missing_run,
       coalesce(max(length) FILTER (value <> 0), 0) AS longest_stuck_run
FROM sized GROUP BY device_id, measure
