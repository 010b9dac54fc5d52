SELECT * FROM (
    SELECT device, timestamp, CO2_level, humidity, temperature, unnest([
        if(isfinite(CO2_level) AND CO2_level < 0, 'co2_range', NULL),
        if(isfinite(humidity) AND humidity NOT BETWEEN 0 AND 100, 'humidity_range', NULL),
        if(isfinite(temperature) AND temperature < -273, 'temperature_range', NULL),
        if(
            NOT (isfinite(CO2_level) AND isfinite(humidity) AND isfinite(temperature)),
            'not_finite', NULL
        ),
        if(utc::DATE > first_received, 'future_time', NULL)
    ]) AS rule
    FROM readings
)
WHERE rule IS NOT NULL
