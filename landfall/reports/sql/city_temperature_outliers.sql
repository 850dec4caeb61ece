-- uses: city_readings
SELECT
    *,
    median(average_temperature) OVER same_season AS usual_temperature,
    count(*) OVER same_season AS readings
FROM city_readings
WINDOW same_season AS (PARTITION BY city, country, month(dt))
QUALIFY count(*) OVER same_season >= 3 AND abs(average_temperature - usual_temperature) > 5
