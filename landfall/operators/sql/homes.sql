-- One name and temperature per listed code: names with readings first, then the smallest.
-- uses: country_names, country_means
SELECT country_code, country_name, average_temperature
FROM country_names LEFT JOIN country_means USING (country_name)
QUALIFY row_number() OVER (
    PARTITION BY country_code ORDER BY average_temperature IS NULL, country_name NULLS LAST
) = 1
