SELECT first_received AS received, area, month,
    count(*) OVER (PARTITION BY area, month, first_received) AS new_readings,
    count(*) OVER so_far AS readings,
    avg(CO2_level) OVER so_far AS mean_CO2_level,
    avg(humidity) OVER so_far AS mean_humidity,
    avg(temperature) OVER so_far AS mean_temperature
FROM silver
WINDOW so_far AS (PARTITION BY area, month ORDER BY first_received)
QUALIFY row_number() OVER (PARTITION BY area, month, first_received) = 1
