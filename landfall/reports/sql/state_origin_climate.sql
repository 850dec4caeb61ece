-- uses: filings, homes
SELECT
    i94addr AS state_code,
    count(*) AS arrivals,
    count(average_temperature) AS with_temperature,
    avg(average_temperature) AS origin_temperature,
    (SELECT avg(average_temperature) FROM filings JOIN homes USING (country_code))
        AS overall_temperature
FROM filings LEFT JOIN homes USING (country_code)
WHERE i94addr IS NOT NULL
GROUP BY i94addr
