WITH RECURSIVE links AS (
    SELECT a.ident, b.ident AS other
    FROM airport_codes a JOIN airport_codes b USING (gps_code)
    WHERE gps_code <> ''
    UNION
    SELECT a.ident, b.ident
    FROM airport_codes a JOIN airport_codes b USING (local_code, iso_country)
    WHERE local_code <> '' AND iso_country <> ''
),
reachable (start, ident) AS (
    SELECT DISTINCT ident, ident FROM airport_codes WHERE ident IS NOT NULL
    UNION
    SELECT start, other FROM reachable JOIN links USING (ident) WHERE other IS NOT NULL
)
SELECT start AS ident, min(ident) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY start
