-- uses: country_dimension_load, readings, temperature_delivery_merge
SELECT
    country_code,
    country_name,
    (SELECT count(*) FROM readings WHERE country = country_name) AS readings_before,
    (SELECT count(*) FROM temperature_delivery_merge WHERE country = country_name)
        AS readings_after,
    average_temperature AS temperature_before,
    (SELECT avg(average_temperature) FROM temperature_delivery_merge WHERE country = country_name)
        AS temperature_after
FROM country_dimension_load
