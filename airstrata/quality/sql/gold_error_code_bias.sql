WITH judged AS (
    SELECT area, month, measure, value,
        CASE measure
            WHEN 'CO2_level' THEN value BETWEEN 300 AND 9000
            WHEN 'humidity' THEN value BETWEEN 0 AND 100
            ELSE value BETWEEN -60 AND 80
        END AS credible
    FROM silver UNPIVOT (value FOR measure IN (CO2_level, humidity, temperature))
)
SELECT area, month, measure, count(*) AS n_values, count(*) FILTER (NOT credible) AS n_errors,
    avg(value) AS published_mean, avg(value) FILTER (credible) AS credible_mean,
    published_mean - credible_mean AS bias
FROM judged
GROUP BY area, month, measure
HAVING n_errors > 0
