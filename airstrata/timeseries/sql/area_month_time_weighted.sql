WITH held AS (
    SELECT *,
        epoch_us(lead(timestamp) OVER (PARTITION BY device ORDER BY timestamp))
        - epoch_us(timestamp) AS pause,
        least(pause / 3.6e9, 2) AS hours
    FROM points
)
SELECT area, month(utc)::INTEGER AS month, sum(hours) AS held_hours,
    sum(hours * CO2_level) / sum(hours) AS mean_CO2_level
FROM held JOIN device_areas USING (device)
WHERE pause IS NOT NULL
GROUP BY 1, 2
