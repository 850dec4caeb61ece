SELECT * FROM i94_arrivals ORDER BY ALL NULLS LAST LIMIT 5
