WITH calendar AS (
    SELECT exported, lead(exported) OVER (ORDER BY exported) AS next_export
    FROM (SELECT DISTINCT exported FROM device_exports)
),
entries AS (
    SELECT *, [type, area, customer] AS entry
    FROM device_exports JOIN calendar USING (exported)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code, exported
        ORDER BY area DESC NULLS LAST, type DESC NULLS LAST, customer DESC NULLS LAST
    ) = 1
),
marked AS (
    SELECT *,
        lag(next_export) OVER own IS DISTINCT FROM exported
        OR lag(entry) OVER own IS DISTINCT FROM entry AS starts
    FROM entries
    WINDOW own AS (PARTITION BY code ORDER BY exported)
)
SELECT code, min(exported) AS valid_from, last(next_export ORDER BY exported) AS valid_to,
    type, area, customer
FROM (SELECT *, count_if(starts) OVER (PARTITION BY code ORDER BY exported) AS run FROM marked)
GROUP BY code, run, type, area, customer
