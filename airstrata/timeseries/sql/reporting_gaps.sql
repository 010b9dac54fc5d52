WITH intervals AS (
    SELECT device, timestamp AS gap_start,
        lead(timestamp) OVER (PARTITION BY device ORDER BY timestamp) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS length
    FROM (SELECT DISTINCT device, timestamp FROM sensor_readings)
    WHERE device IS NOT NULL AND timestamp IS NOT NULL
),
medians AS (
    SELECT device, list_sort(list(length))[(count(*) + 1) // 2] AS usual
    FROM intervals
    WHERE length IS NOT NULL
    GROUP BY device
)
SELECT device, gap_start, gap_end, length / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals JOIN medians USING (device)
WHERE length > 3 * usual
