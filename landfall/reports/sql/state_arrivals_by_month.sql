-- uses: arrivals, homes, state_dimension_load
SELECT
    left(arrival_date::VARCHAR, 7) AS arrival_month,
    i94addr AS state_code,
    if(isnan(i94visa), NULL, i94visa) AS i94visa,
    count(*) AS arrivals,
    avg(average_temperature) AS home_temperature,
    1000 * count(*) / nullif(any_value(population), 0) AS arrivals_per_1000
FROM arrivals
LEFT JOIN homes USING (country_code)
LEFT JOIN state_dimension_load states ON states.state_code = i94addr
GROUP BY 1, 2, 3
