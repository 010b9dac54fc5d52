SELECT area, month,
    (row_number() OVER (PARTITION BY area, month ORDER BY avg(CO2_level) DESC, device))::INTEGER
        AS position,
    device, count(*) AS readings, avg(CO2_level) AS mean_CO2_level
FROM finite_readings JOIN device_areas USING (device)
WHERE CO2_level IS NOT NULL
GROUP BY area, month, device
QUALIFY position <= 10
