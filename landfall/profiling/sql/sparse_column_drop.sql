-- uses: source_columns, missing_cells, missing_value_counts
WITH verdicts AS (
    SELECT *, row_count > 0 AND missing * 5 >= row_count * 4 AS dropped
    FROM missing_value_counts JOIN source_columns USING (table_name, column_name)
),
stored AS (
    SELECT table_name, count(DISTINCT row_no) AS rows_out
    FROM missing_cells JOIN verdicts USING (table_name, column_name)
    WHERE NOT dropped AND NOT is_missing
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (dropped), '') AS dropped_columns,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (NOT dropped), '') AS kept_columns,
    max(row_count) AS rows_in,
    coalesce(max(rows_out), 0) AS rows_out
FROM verdicts LEFT JOIN stored USING (table_name)
GROUP BY table_name
