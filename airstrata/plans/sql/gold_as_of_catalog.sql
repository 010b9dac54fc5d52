WITH dated AS (
    SELECT *, (SELECT max(exported) FROM device_exports WHERE exported <= day) AS in_force
    FROM (SELECT *, utc::DATE AS day FROM readings)
)
SELECT nullif(area, '') AS area, month,
    replace(regexp_replace(
        format('{:,.3f}', avg(COLUMNS('^(CO2_level|humidity|temperature)$'))), '-?nan', 'NaN'
    ), 'inf', '∞') AS "avg_\1"
FROM dated JOIN device_exports ON code = device AND exported = in_force
GROUP BY 1, 2
