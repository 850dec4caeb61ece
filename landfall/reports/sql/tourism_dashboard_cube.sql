-- uses: arrivals
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(arrival_month) = 0, 'arrival_month', NULL),
        if(grouping(country_code) = 0, 'country_code', NULL),
        if(grouping(state_code) = 0, 'state_code', NULL),
        if(grouping(travel_mode) = 0, 'travel_mode', NULL)
    ), ''), 'total') AS grouped_by,
    arrival_month,
    country_code,
    state_code,
    travel_mode,
    count(*) AS arrivals,
    count(DISTINCT admnum) FILTER (admnum > 0) AS admissions
FROM (
    SELECT
        left(arrival_date::VARCHAR, 7) AS arrival_month,
        country_code,
        i94addr AS state_code,
        CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' ELSE 'Not reported' END
            AS travel_mode,
        admnum
    FROM arrivals
)
GROUP BY CUBE (arrival_month, country_code, state_code, travel_mode)
HAVING count(*) > 0
