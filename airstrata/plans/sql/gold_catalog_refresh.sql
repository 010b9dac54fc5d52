WITH moves AS (
    SELECT code, nullif(area, '') AS area
    FROM (SELECT code, area, 1 AS gain FROM devices UNION ALL SELECT code, area, -1 FROM latest_export)
    GROUP BY ALL
    HAVING sum(gain) <> 0
),
changed AS (SELECT DISTINCT area, month FROM readings JOIN moves ON code = device)
SELECT area, month,
    replace(regexp_replace(
        format('{:,.3f}', avg(COLUMNS('^(CO2_level|humidity|temperature)$'))), '-?nan', 'NaN'
    ), 'inf', '∞') AS "avg_\1",
    EXISTS (
        FROM changed
        WHERE changed.area IS NOT DISTINCT FROM silver.area
            AND changed.month IS NOT DISTINCT FROM silver.month
    ) AS refreshed
FROM silver
GROUP BY area, month
