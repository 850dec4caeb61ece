-- uses: source_columns, missing_cells
SELECT pattern, missing_columns, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT
        coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (is_missing), '') AS pattern,
        sum(is_missing::INT)::INT AS missing_columns
    FROM missing_cells JOIN source_columns USING (table_name, column_name)
    WHERE table_name = 'i94_arrivals'
    GROUP BY row_no
)
GROUP BY pattern, missing_columns
