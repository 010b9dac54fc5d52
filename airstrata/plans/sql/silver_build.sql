SELECT area, CO2_level, humidity, temperature, month FROM silver
