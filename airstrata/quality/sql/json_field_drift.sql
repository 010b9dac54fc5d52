SELECT split_part(sensor_lines.path, '/', 1) AS folder, member.key AS field,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
        ELSE 'number'
    END AS kind,
    count(*) AS line_count,
    member.key IN ('device', 'timestamp', 'CO2_level', 'humidity', 'temperature') AS declared
FROM sensor_lines, json_each(doc) AS member
WHERE json_type(doc) = 'OBJECT'
GROUP BY 1, 2, 3
