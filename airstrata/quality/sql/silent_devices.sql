SELECT code, if(max(received) IS NULL, 'never', 'stopped') AS status, max(received) AS last_received
FROM devices LEFT JOIN sensor_readings ON device = code
WHERE code IS NOT NULL
GROUP BY code
HAVING max(received) IS NULL OR (SELECT max(received) FROM sensor_readings) - max(received) > 7
