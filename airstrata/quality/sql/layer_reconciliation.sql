WITH clean AS (
    SELECT first_received AS received, device,
        (SELECT count(*) FROM devices WHERE code = device) AS copies
    FROM readings
)
SELECT received, bronze_rows, bronze_rows - count(copies) AS resent_rows,
    count(copies) AS clean_rows,
    count(copies) FILTER (device IS NULL) AS no_device,
    count(device) FILTER (copies = 0) AS unlisted,
    count(device) FILTER (copies > 0) AS matched,
    coalesce(sum(copies), 0)::BIGINT AS silver_rows
FROM (SELECT received, count(*) AS bronze_rows FROM sensor_readings GROUP BY received)
LEFT JOIN clean USING (received)
GROUP BY received, bronze_rows
