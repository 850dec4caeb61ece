-- uses: city_readings
WITH decades AS (
    SELECT
        country,
        (year(dt) // 10 * 10)::INT AS decade,
        count(*) AS readings,
        count(DISTINCT city) AS cities,
        avg(average_temperature) AS average_temperature,
        min(average_temperature) AS coldest,
        max(average_temperature) AS warmest
    FROM city_readings
    GROUP BY 1, 2
)
SELECT now.*, now.average_temperature - earlier.average_temperature AS decade_change
FROM decades now
LEFT JOIN decades earlier ON earlier.country = now.country AND earlier.decade = now.decade - 10
