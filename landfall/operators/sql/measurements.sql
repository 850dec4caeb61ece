-- The temperature rows that have a temperature.
SELECT * FROM city_temperatures WHERE NOT isnan(average_temperature)
