SELECT area, isodow(utc)::INTEGER AS weekday, hour(utc)::INTEGER AS hour, count(*) AS readings,
    avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1"
FROM finite_pairs
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
