SELECT device AS code, timestamp, CO2_level, humidity, temperature, month FROM readings
