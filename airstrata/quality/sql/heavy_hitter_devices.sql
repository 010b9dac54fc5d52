SELECT received, device, (sum(count(*)) OVER (PARTITION BY received))::BIGINT AS day_rows,
    count(*) AS estimated_rows
FROM sensor_readings
WHERE device IS NOT NULL
GROUP BY received, device
QUALIFY estimated_rows * 100 >= day_rows * 5
