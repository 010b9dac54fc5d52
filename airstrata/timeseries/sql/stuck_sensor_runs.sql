SELECT device, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS points,
    CO2_level
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY device ORDER BY timestamp)
        - row_number() OVER (PARTITION BY device, CO2_level ORDER BY timestamp) AS run
    FROM points
)
GROUP BY device, CO2_level, run
HAVING count(*) >= 6
