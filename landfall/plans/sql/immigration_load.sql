-- uses: arrivals, country_names, country_means
SELECT
    year(arrival_date)::INT AS arrival_year,
    month(arrival_date)::INT AS arrival_month,
    country_code,
    country_name,
    count(*) AS arrivals,
    average_temperature
FROM arrivals
LEFT JOIN country_names USING (country_code)
LEFT JOIN country_means USING (country_name)
GROUP BY ALL
