WITH versions AS (
    SELECT 1 AS version, * FROM silver
    WHERE first_received < (SELECT max(received) FROM sensor_readings)
    UNION ALL
    SELECT 2, * FROM silver
)
SELECT version, area, month,
    replace(regexp_replace(
        format('{:,.3f}', avg(COLUMNS('^(CO2_level|humidity|temperature)$'))), '-?nan', 'NaN'
    ), 'inf', '∞') AS "avg_\1"
FROM versions
GROUP BY version, area, month
