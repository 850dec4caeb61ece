-- uses: filings
SELECT
    i94addr AS state_code,
    stay_date,
    count(*) FILTER (stay_date BETWEEN arrival_date AND departure_date) AS present,
    count(*) FILTER (stay_date >= arrival_date AND departure_date IS NULL) AS unclosed
FROM (
    SELECT i94addr, arrival_date, departure_date,
        DATE '2016-01-01' + unnest(range(366))::INT AS stay_date
    FROM filings
    WHERE i94addr IS NOT NULL AND arrival_date IS NOT NULL
        AND (departure_date < arrival_date) IS NOT TRUE
)
GROUP BY ALL
