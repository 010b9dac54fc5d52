SELECT * FROM (
    SELECT code, unnest([
        if(code IS NULL, 'no_code', NULL),
        if(bool_or(type IS NULL OR area IS NULL OR customer IS NULL), 'missing_field', NULL),
        if(count(code) > count(DISTINCT [type, area, customer]), 'repeated_row', NULL),
        if(code IS NOT NULL AND count(DISTINCT [type, area, customer]) > 1, 'conflicting_rows', NULL)
    ]) AS problem, count(*) AS catalog_rows
    FROM devices
    GROUP BY code
)
WHERE problem IS NOT NULL
