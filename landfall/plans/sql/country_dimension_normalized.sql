-- uses: filings, country_names, readings
SELECT
    country_code,
    country_name,
    count(average_temperature) AS readings,
    avg(average_temperature) AS average_temperature
FROM (
    SELECT country_code, min(nullif(upper(trim(country_name, ' ')), '')) AS country_name
    FROM filings LEFT JOIN country_names USING (country_code)
    WHERE country_code IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN readings ON upper(trim(country, ' ')) = country_name
GROUP BY ALL
