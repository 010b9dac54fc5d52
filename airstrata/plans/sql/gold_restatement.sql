WITH sides AS (
    SELECT 'old' AS side, code, nullif(area, '') AS area FROM latest_export
    UNION ALL
    SELECT 'new', code, nullif(area, '') FROM devices
),
compared AS (
    SELECT *, sum(if(side = 'new', 1, -1)) OVER (PARTITION BY area, month, device) AS gained
    FROM readings JOIN sides ON code = device
)
SELECT area, month,
    count(*) FILTER (side = 'old') AS old_readings,
    count(*) FILTER (side = 'new') AS new_readings,
    avg(CO2_level) FILTER (side = 'old') AS old_CO2_level,
    avg(CO2_level) FILTER (side = 'new') AS new_CO2_level,
    avg(humidity) FILTER (side = 'old') AS old_humidity,
    avg(humidity) FILTER (side = 'new') AS new_humidity,
    avg(temperature) FILTER (side = 'old') AS old_temperature,
    avg(temperature) FILTER (side = 'new') AS new_temperature
FROM compared
GROUP BY area, month
HAVING bool_or(gained <> 0)
