WITH excesses AS (
    SELECT area, device, day,
        mean - avg(mean) OVER (
            PARTITION BY area, day
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS excess
    FROM daily_means JOIN device_areas USING (device)
    WHERE area IS NOT NULL
)
SELECT area, device, count(excess) AS n_days, avg(excess) AS mean_excess,
    regr_slope(excess, day - DATE '1970-01-01') AS drift_per_day
FROM excesses
GROUP BY area, device
HAVING count(excess) >= 5
