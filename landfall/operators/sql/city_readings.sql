-- The readings whose date, city and country are known.
-- uses: readings
SELECT * FROM readings WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
