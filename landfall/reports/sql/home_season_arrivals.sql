-- uses: filings, homes, readings
SELECT
    country_code,
    arrival_month,
    arrivals,
    arrivals / sum(arrivals) OVER (PARTITION BY country_code) AS share,
    (
        SELECT avg(readings.average_temperature)
        FROM readings
        WHERE country = country_name AND month(dt) = arrival_month
    ) AS home_temperature
FROM (
    SELECT country_code, month(arrival_date)::INT AS arrival_month, count(*) AS arrivals
    FROM filings
    WHERE country_code IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN homes USING (country_code)
