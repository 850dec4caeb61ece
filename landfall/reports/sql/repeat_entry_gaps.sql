-- uses: filings
WITH used AS (FROM filings WHERE admnum > 0 AND arrival_date IS NOT NULL),
entries AS (
    SELECT *,
        arrival_date - lag(arrival_date) OVER (PARTITION BY admnum ORDER BY arrival_date) AS gap
    FROM (SELECT DISTINCT admnum, arrival_date FROM used)
)
SELECT
    admnum,
    count(*) AS entries,
    min(arrival_date) AS first_entry,
    max(arrival_date) AS last_entry,
    min(gap)::INT AS shortest_gap,
    max(gap)::INT AS longest_gap,
    (SELECT count(DISTINCT i94port) FROM used WHERE used.admnum = entries.admnum) AS ports
FROM entries
GROUP BY admnum
HAVING count(*) >= 2
