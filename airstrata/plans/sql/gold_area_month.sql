SELECT area, month,
    replace(regexp_replace(
        format('{:,.3f}', avg(COLUMNS('^(CO2_level|humidity|temperature)$'))), '-?nan', 'NaN'
    ), 'inf', '∞') AS "avg_\1"
FROM silver
GROUP BY area, month
