WITH spellings AS (
    SELECT name,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded,
        bool_or(is_code) AS is_code
    FROM (SELECT code AS name, true AS is_code FROM devices UNION SELECT device, false FROM readings)
    GROUP BY name
),
unlisted AS (
    SELECT name AS device, min(name) FILTER (is_code) OVER (PARTITION BY folded) AS suggested_code
    FROM spellings
    QUALIFY NOT is_code
)
SELECT device, count(*) AS readings, min(timestamp) AS first_time, max(timestamp) AS last_time,
    suggested_code
FROM readings JOIN unlisted USING (device)
GROUP BY device, suggested_code
