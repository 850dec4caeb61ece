-- uses: filings
SELECT
    country_code,
    if(isnan(i94visa), NULL, i94visa) AS i94visa,
    count(*) AS due,
    count(*) FILTER (departure_date > admitted_until) AS left_late,
    count(*) FILTER (departure_date IS NULL) AS no_departure,
    (left_late + no_departure) / due AS overstay_rate
FROM filings
WHERE admitted_until <= '2016-12-31'
GROUP BY 1, 2
