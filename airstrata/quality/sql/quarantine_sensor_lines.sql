SELECT path, line,
    CASE
        WHEN doc IS NULL THEN 'unparsable'
        WHEN (timestamp IS NULL AND (doc ->> 'timestamp') IS NOT NULL)
            OR (CO2_level IS NULL AND (doc ->> 'CO2_level') IS NOT NULL)
            OR (humidity IS NULL AND (doc ->> 'humidity') IS NOT NULL)
            OR (temperature IS NULL AND (doc ->> 'temperature') IS NOT NULL) THEN 'bad_field'
        WHEN device IS NULL THEN 'no_device'
        WHEN timestamp IS NULL THEN 'no_timestamp'
    END AS reason
FROM parsed_lines
WHERE reason IS NOT NULL
