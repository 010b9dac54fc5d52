SELECT device, timestamp, CO2_level, humidity, temperature, received FROM sensor_readings
