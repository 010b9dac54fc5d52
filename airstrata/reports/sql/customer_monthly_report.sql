SELECT customer, type, year(utc)::INTEGER AS year, month,
    count(DISTINCT device) AS senders, count(*) AS readings,
    avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1"
FROM finite_pairs
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4
