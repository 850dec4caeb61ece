-- uses: country_names
SELECT
    i94cit AS birth_code,
    i94res AS residence_code,
    (SELECT min(country_name) FROM country_names WHERE country_code = i94cit) AS birth_name,
    (SELECT min(country_name) FROM country_names WHERE country_code = i94res) AS residence_name,
    count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY i94cit) AS share
FROM i94_arrivals
WHERE NOT isnan(i94cit) AND NOT isnan(i94res)
GROUP BY i94cit, i94res
QUALIFY i94cit <> i94res
