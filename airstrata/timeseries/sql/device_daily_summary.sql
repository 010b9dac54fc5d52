SELECT device, utc::DATE AS day, count(*) AS readings,
    min(timestamp) AS first_time, max(timestamp) AS last_time,
    avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1",
    max(CO2_level) AS max_CO2_level
FROM finite_readings
WHERE device IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
