WITH moments AS (
    SELECT area, count(*) AS n, avg(CO2_level) AS c, avg(humidity) AS h, avg(temperature) AS t,
        var_pop(CO2_level) AS cc, var_pop(humidity) AS hh, var_pop(temperature) AS tt,
        covar_pop(humidity, temperature) AS ht,
        covar_pop(humidity, CO2_level) AS hc,
        covar_pop(temperature, CO2_level) AS tc
    FROM possible_pairs
    GROUP BY area
),
fitted AS (
    SELECT *, if(hh * tt - ht * ht > 1e-12 * hh * tt, hh * tt - ht * ht, NULL) AS determinant,
        (tt * hc - ht * tc) / determinant AS humidity_slope,
        (hh * tc - ht * hc) / determinant AS temperature_slope
    FROM moments
)
SELECT area, n AS readings, c - humidity_slope * h - temperature_slope * t AS intercept,
    humidity_slope, temperature_slope,
    (humidity_slope * hc + temperature_slope * tc) / nullif(cc, 0) AS r_squared
FROM fitted
