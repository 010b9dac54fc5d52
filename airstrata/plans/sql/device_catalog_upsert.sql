SELECT code, type, area, customer,
    min(exported) OVER (PARTITION BY code) AS first_exported,
    exported AS last_exported,
    exported = (SELECT max(exported) FROM device_exports) AS active
FROM device_exports
WHERE code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code
    ORDER BY exported DESC, area DESC NULLS LAST, type DESC NULLS LAST, customer DESC NULLS LAST
) = 1
