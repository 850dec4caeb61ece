-- uses: source_columns, missing_cells
SELECT
    table_name,
    column_name,
    count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS missing,
    avg(is_missing::INT) AS missing_share
FROM source_columns LEFT JOIN missing_cells USING (table_name, column_name)
GROUP BY ALL
