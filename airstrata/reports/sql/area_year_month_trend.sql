WITH monthly AS (
    SELECT area, year(utc)::INTEGER AS year, month, count(*) AS readings,
        avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\1"
    FROM finite_pairs
    WHERE timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.*,
    month_before.mean_CO2_level AS prior_month_CO2_level,
    year_before.mean_CO2_level AS prior_year_CO2_level
FROM monthly AS this
LEFT JOIN monthly AS month_before
    ON month_before.area IS NOT DISTINCT FROM this.area
    AND month_before.year * 12 + month_before.month + 1 = this.year * 12 + this.month
LEFT JOIN monthly AS year_before
    ON year_before.area IS NOT DISTINCT FROM this.area
    AND year_before.year + 1 = this.year AND year_before.month = this.month
