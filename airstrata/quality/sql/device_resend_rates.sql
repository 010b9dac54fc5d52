WITH copies AS (
    SELECT device, row_number() OVER alike AS copy, received > min(received) OVER alike AS is_later
    FROM sensor_readings
    WINDOW alike AS (PARTITION BY device, timestamp, CO2_level, humidity, temperature)
)
SELECT device, count(*) AS delivered_rows, count(*) FILTER (copy = 1) AS readings,
    count(*) FILTER (is_later) AS resent_later,
    count(*) FILTER (copy > 1) / count(*) AS resend_share
FROM copies
GROUP BY device
