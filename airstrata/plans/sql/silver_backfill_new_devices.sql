SELECT area, CO2_level, humidity, temperature, month FROM silver ANTI JOIN latest_export USING (code)
