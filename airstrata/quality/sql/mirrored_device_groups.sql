WITH RECURSIVE links AS (
    SELECT one.device, other.device AS partner
    FROM finite_readings AS one
    JOIN finite_readings AS other USING (timestamp, CO2_level, humidity, temperature)
    WHERE one.device <> other.device
    GROUP BY 1, 2
    HAVING count(*) >= 3
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.device, links.partner FROM reached JOIN links ON links.device = reached.partner
)
SELECT device, min(partner) AS group_device, count(*) AS group_size FROM reached GROUP BY device
