-- uses: arrivals
SELECT
    year(arrival_date)::INT AS arrival_year,
    month(arrival_date)::INT AS arrival_month,
    dayofweek(arrival_date)::INT + 1 AS arrival_weekday,
    count(*) AS arrivals,
    count(DISTINCT arrival_date) AS days,
    count(*) / nullif(count(DISTINCT arrival_date), 0) AS arrivals_per_day
FROM arrivals
GROUP BY ALL
