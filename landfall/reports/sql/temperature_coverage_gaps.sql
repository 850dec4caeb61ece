-- uses: city_readings
SELECT
    city,
    country,
    (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
    (month - INTERVAL 1 MONTH)::DATE AS gap_end,
    datediff('month', previous, month)::INT - 1 AS months
FROM (
    SELECT *, lag(month) OVER (PARTITION BY city, country ORDER BY month) AS previous
    FROM (SELECT DISTINCT city, country, date_trunc('month', dt) AS month FROM city_readings)
)
WHERE datediff('month', previous, month) > 1
