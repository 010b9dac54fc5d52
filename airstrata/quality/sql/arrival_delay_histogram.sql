WITH arrivals AS (
    SELECT received - timezone('UTC', timestamp)::DATE AS delay, false AS is_first
    FROM sensor_readings
    UNION ALL
    SELECT first_received - utc::DATE, true FROM readings
),
counted AS (
    SELECT delay::INTEGER AS delay_days,
        count(*) FILTER (NOT is_first) AS delivered_rows,
        count(*) FILTER (is_first) AS first_arrivals
    FROM arrivals
    WHERE delay IS NOT NULL
    GROUP BY delay
)
SELECT *,
    sum(first_arrivals) OVER (ORDER BY delay_days) / sum(first_arrivals) OVER () AS share_arrived
FROM counted
