WITH per_device AS (
    SELECT device, month, avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "\1"
    FROM finite_readings
    GROUP BY device, month
)
SELECT area, month, count(*) AS senders,
    avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1"
FROM per_device JOIN device_areas USING (device)
GROUP BY area, month
