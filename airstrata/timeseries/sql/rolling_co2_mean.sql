SELECT device, timestamp, CO2_level,
    count(*) OVER last_day AS window_points, avg(CO2_level) OVER last_day AS rolling_mean
FROM points
WINDOW last_day AS (
    PARTITION BY device ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 86400000000 - 1 PRECEDING AND CURRENT ROW
)
