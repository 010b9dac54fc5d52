SELECT device, timestamp, CO2_level,
    median(CO2_level::DOUBLE) OVER (
        PARTITION BY device ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    ) AS local_median
FROM points
QUALIFY abs(CO2_level - local_median) > 500
