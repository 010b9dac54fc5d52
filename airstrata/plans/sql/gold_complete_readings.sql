SELECT area, month,
    format('{:,.3f}', avg(COLUMNS('^(CO2_level|humidity|temperature)$'))) AS "avg_\1",
    count(*) AS readings
FROM silver
WHERE timestamp IS NOT NULL AND isfinite(CO2_level) AND isfinite(humidity) AND isfinite(temperature)
GROUP BY area, month
