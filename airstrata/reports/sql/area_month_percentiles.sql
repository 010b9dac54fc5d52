SELECT area, month, measure, count(*) AS n_values,
    quantile_cont(value::DOUBLE, 0.5) AS p50,
    quantile_cont(value::DOUBLE, 0.95) AS p95,
    quantile_cont(value::DOUBLE, 0.99) AS p99
FROM finite_pairs UNPIVOT (value FOR measure IN (CO2_level, humidity, temperature))
GROUP BY area, month, measure
