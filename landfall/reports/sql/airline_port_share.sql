-- uses: filings
SELECT
    i94port AS port,
    airline,
    count(*) AS arrivals,
    count(DISTINCT arrival_date || ltrim(fltno, '0')) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY i94port) AS share,
    rank() OVER (PARTITION BY i94port ORDER BY count(*) DESC)::INT AS port_rank
FROM filings
WHERE i94mode = 1 AND i94port IS NOT NULL AND airline IS NOT NULL
GROUP BY i94port, airline
