-- uses: arrivals
SELECT DISTINCT
    arrival_date::VARCHAR AS arrdate,
    day(arrival_date)::INT AS arrival_day,
    week(arrival_date)::INT AS arrival_week,
    month(arrival_date)::INT AS arrival_month,
    year(arrival_date)::INT AS arrival_year,
    dayofweek(arrival_date)::INT + 1 AS arrival_weekday,
    coalesce(strftime(arrival_date, '%Y%m%d')::BIGINT, 0) AS id
FROM arrivals
