SELECT device, timestamp, count(*) AS versions,
    count(DISTINCT [CO2_level]) > 1 AS CO2_level_differs,
    count(DISTINCT [humidity]) > 1 AS humidity_differs,
    count(DISTINCT [temperature]) > 1 AS temperature_differs
FROM readings
WHERE device IS NOT NULL AND timestamp IS NOT NULL
GROUP BY device, timestamp
HAVING count(*) > 1
