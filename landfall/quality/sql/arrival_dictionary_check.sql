-- uses: arrivals
SELECT
    cicid,
    admnum,
    concat_ws(
        ',',
        if(cicid IS NULL, 'cicid', NULL),
        if(if(isnan(i94yr), NULL, i94yr) NOT IN (FROM range(1000, 10000)), 'i94yr', NULL),
        if(if(isnan(i94mon), NULL, i94mon) NOT IN (FROM range(1, 13)), 'i94mon', NULL),
        if(if(isnan(i94cit), NULL, i94cit) NOT IN (FROM range(100, 1000)), 'i94cit', NULL),
        if(if(isnan(i94res), NULL, i94res) NOT IN (FROM range(100, 1000)), 'i94res', NULL),
        if(arrival_date IS NULL, 'arrdate', NULL),
        if(if(isnan(i94mode), NULL, i94mode) NOT IN (1, 2, 3, 9), 'i94mode', NULL),
        if(NOT isnan(depdate) AND departure_date IS NULL OR departure_date < arrival_date,
            'depdate', NULL),
        if(if(isnan(i94visa), NULL, i94visa) NOT IN (1, 2, 3), 'i94visa', NULL),
        if(if(isnan(biryear), NULL, biryear) NOT IN (FROM range(1000, 10000)), 'biryear', NULL)
    ) AS broken_rules
FROM arrivals
WHERE broken_rules <> ''
