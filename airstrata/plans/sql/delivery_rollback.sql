WITH withdrawn AS (
    SELECT device, timestamp, CO2_level, humidity, temperature,
        count(*) FILTER (received = DATE '2023-08-14') AS bronze_deleted,
        count(*) FILTER (received <> DATE '2023-08-14') AS bronze_left
    FROM sensor_readings
    GROUP BY ALL
    HAVING bronze_deleted > 0
)
SELECT *, (SELECT count(*) FROM devices WHERE code = device AND bronze_left = 0) AS silver_deleted
FROM withdrawn
