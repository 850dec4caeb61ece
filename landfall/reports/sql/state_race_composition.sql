-- uses: complete_demographics
SELECT
    state_code,
    race,
    count(*) AS cities,
    sum(largest)::BIGINT AS people,
    sum(largest) / nullif(sum(sum(largest)) OVER (PARTITION BY state_code), 0) AS share,
    (SELECT count(*) FROM i94_arrivals WHERE i94addr = state_code) AS state_arrivals
FROM (
    SELECT city, state_code, race, max("count") AS largest
    FROM complete_demographics
    WHERE (city || state_code || race || "count") IS NOT NULL
    GROUP BY ALL
)
GROUP BY state_code, race
