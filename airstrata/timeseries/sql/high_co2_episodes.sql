WITH marked AS (
    SELECT *, CO2_level <= 1000 OR utc > lag(utc) OVER own + INTERVAL 3 HOUR AS breaks
    FROM points
    WINDOW own AS (PARTITION BY device ORDER BY timestamp)
)
SELECT device, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS points,
    max(CO2_level) AS peak_CO2_level
FROM (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY device ORDER BY timestamp) AS episode
    FROM marked
)
WHERE CO2_level > 1000
GROUP BY device, episode
