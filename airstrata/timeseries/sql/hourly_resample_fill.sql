WITH observed AS (
    SELECT device, date_trunc('hour', utc) AS hour, avg(CO2_level) AS mean FROM points GROUP BY 1, 2
),
steps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER own) AS distance, lead(mean) OVER own AS next
    FROM observed
    WINDOW own AS (PARTITION BY device ORDER BY hour)
)
SELECT device, timezone('UTC', hour) AS hour_start, mean AS CO2_level, false AS filled FROM observed
UNION ALL
SELECT device, timezone('UTC', hour + to_hours(step)), mean + (next - mean) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM steps WHERE distance <= 7)
