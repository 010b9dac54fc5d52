SELECT ['area_month', 'area', 'month', 'total'][grouping(area, month) + 1] AS level, area, month,
    count(*) AS readings, count(DISTINCT device) AS senders,
    avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1"
FROM finite_pairs
GROUP BY CUBE (area, month)
HAVING count(*) > 0
