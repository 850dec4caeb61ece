-- uses: filings
SELECT
    date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) AS arrivals,
    count(*) - count(filed_on) AS undated,
    count(*) FILTER (filed_on > last_day(arrival_date)) AS filed_after_month,
    count(*) FILTER ((i94yr = year(arrival_date) AND i94mon = month(arrival_date)) IS NOT TRUE)
        AS in_other_file,
    avg(filed_on - arrival_date) AS mean_delay,
    max(filed_on - arrival_date)::INT AS longest_delay
FROM filings
WHERE arrival_date IS NOT NULL
GROUP BY 1
