WITH calendar AS (
    SELECT unnest(generate_series(min(received), max(received), INTERVAL 1 DAY))::DATE AS day
    FROM sensor_readings
)
SELECT day AS received, count(received) AS delivered_rows, count(DISTINCT device) AS senders,
    count(received) - count(device) AS missing_device,
    count(received) - count(timestamp) AS missing_timestamp,
    count(received) - count(*) FILTER (isfinite(CO2_level)) AS missing_CO2_level,
    count(received) - count(*) FILTER (isfinite(humidity)) AS missing_humidity,
    count(received) - count(*) FILTER (isfinite(temperature)) AS missing_temperature
FROM calendar LEFT JOIN sensor_readings ON received = day
GROUP BY day
