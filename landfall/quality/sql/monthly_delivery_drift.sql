WITH shares AS (
    SELECT month, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share
    FROM (
        -- Adding 0.0 makes -0.0 the same text as 0.0.
        SELECT i94mon::INT AS month, i94port, i94addr, gender, visatype,
            if(isnan(i94res), NULL, i94res + 0.0)::VARCHAR AS i94res,
            if(isnan(i94mode), NULL, i94mode + 0.0)::VARCHAR AS i94mode
        FROM i94_arrivals
        WHERE i94yr = 2016 AND i94mon IN (FROM range(1, 13))
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month))))
    GROUP BY month, column_name, value
),
compared AS (
    SELECT
        coalesce(now.month, earlier.month + 1) AS file_month,
        coalesce(now.column_name, earlier.column_name) AS column_name,
        sum(abs(coalesce(now.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
        count(*) FILTER (earlier.share IS NULL) AS new_values,
        count(*) FILTER (now.share IS NULL) AS lost_values
    FROM shares now
    FULL JOIN shares earlier
        ON now.month = earlier.month + 1 AND now.column_name = earlier.column_name
        AND now.value IS NOT DISTINCT FROM earlier.value
    GROUP BY 1, 2
)
FROM compared
WHERE file_month IN (SELECT month FROM shares) AND file_month - 1 IN (SELECT month FROM shares)
