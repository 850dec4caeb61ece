-- uses: arrivals
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY i94visa) AS share
FROM (
    SELECT
        if(isnan(i94visa), NULL, i94visa) AS i94visa,
        CASE WHEN isfinite(i94bir) AND i94bir BETWEEN 0 AND 120
            THEN floor(i94bir / 10)::INT * 10 END AS age_from,
        gender,
        count(*) AS arrivals
    FROM arrivals
    GROUP BY ALL
)
