-- The temperature lines that decode cleanly and have a temperature.
-- uses: readable_temperatures
SELECT * FROM readable_temperatures WHERE average_temperature IS NOT NULL
