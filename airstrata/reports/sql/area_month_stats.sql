SELECT area, month, measure, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM finite_pairs UNPIVOT INCLUDE NULLS (value FOR measure IN (CO2_level, humidity, temperature))
GROUP BY area, month, measure
