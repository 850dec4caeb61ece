-- All columns but the surrogate id.
-- uses: arrivals
SELECT visatype, if(isnan(i94visa), NULL, i94visa) AS i94visa, count(*) AS arrivals
FROM arrivals
GROUP BY ALL
