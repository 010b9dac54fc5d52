WITH
-- Each reading once, with the day on which it first arrived.
readings AS (
    SELECT device, timestamp, CO2_level, humidity, temperature,
        min(received) AS first_received,
        timezone('UTC', timestamp) AS utc,
        month(timezone('UTC', timestamp))::INTEGER AS month
    FROM sensor_readings
    GROUP BY device, timestamp, CO2_level, humidity, temperature
),
finite_readings AS (
    SELECT * REPLACE (
        if(isfinite(CO2_level), CO2_level, NULL) AS CO2_level,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        if(isfinite(temperature), temperature, NULL) AS temperature
    )
    FROM readings
),
-- Each reading with each catalog row of its sender. The stored layers count an empty area as null.
pairs AS (SELECT * FROM readings JOIN devices ON code = device),
silver AS (SELECT * REPLACE (nullif(area, '') AS area) FROM pairs),
finite_pairs AS (SELECT * FROM finite_readings JOIN devices ON code = device),
possible_pairs AS (
    SELECT * FROM finite_pairs
    WHERE CO2_level >= 0 AND humidity BETWEEN 0 AND 100 AND temperature >= -273
),
device_areas AS (SELECT DISTINCT code AS device, area FROM devices),
-- One CO2 value per device and instant, and the daily means of these.
points AS (
    SELECT device, timestamp, timezone('UTC', timestamp) AS utc, max(CO2_level) AS CO2_level
    FROM sensor_readings
    WHERE device IS NOT NULL AND timestamp IS NOT NULL AND isfinite(CO2_level)
    GROUP BY device, timestamp
),
daily_means AS (SELECT device, utc::DATE AS day, avg(CO2_level) AS mean FROM points GROUP BY ALL),
latest_export AS (
    SELECT * FROM device_exports WHERE exported = (SELECT max(exported) FROM device_exports)
),
-- The lines that a load reads, and their fields under the declared schema. A bare NaN is no JSON.
sensor_lines AS (
    SELECT path, line, if(json_valid(replace(line, 'NaN', '?')), line, NULL) AS doc
    FROM sensor_json_lines
    WHERE regexp_full_match(path, 'received=[^/]*/[^/]*\.json') AND regexp_matches(line, '[^ \t]')
),
parsed_lines AS (
    SELECT path, line, doc,
        (doc ->> 'device') AS device,
        TRY_CAST(
            regexp_replace(doc ->> 'timestamp', '([T ][0-9:.]+)$', '\1Z') AS TIMESTAMPTZ
        ) AS timestamp,
        TRY_CAST(replace((doc -> 'CO2_level')::VARCHAR, '"NaN"', 'NaN') AS FLOAT) AS CO2_level,
        TRY_CAST(replace((doc -> 'humidity')::VARCHAR, '"NaN"', 'NaN') AS FLOAT) AS humidity,
        TRY_CAST(replace((doc -> 'temperature')::VARCHAR, '"NaN"', 'NaN') AS FLOAT) AS temperature
    FROM sensor_lines
)
