WITH erased AS (
    SELECT code,
        code IS NOT NULL AND bool_or(customer IS DISTINCT FROM 'Zunvelmor Estates') AS shared,
        count(*) FILTER (customer = 'Zunvelmor Estates') AS catalog_deleted
    FROM devices
    GROUP BY code
    HAVING catalog_deleted > 0
)
SELECT *,
    (SELECT count(*) FROM sensor_readings WHERE device = code AND NOT shared) AS bronze_deleted,
    catalog_deleted * (SELECT count(*) FROM readings WHERE device = code) AS silver_deleted
FROM erased
