-- uses: csv_lines
WITH header_fields AS (
    SELECT *, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INT AS position
    FROM csv_lines
    WHERE line_no = 1 AND table_name <> 'arrival_csv_lines'
),
cells AS (
    SELECT head.table_name, head.file_name, position, column_name, body.fields[position] AS value
    FROM header_fields head
    LEFT JOIN csv_lines body
        ON body.table_name = head.table_name AND body.file_name = head.file_name
        AND body.line_text <> head.line_text AND len(body.fields) = len(head.fields)
)
SELECT
    table_name,
    file_name,
    position,
    column_name,
    count(*) FILTER (value = '') AS empties,
    count(*) FILTER (regexp_full_match(value, '-?\d+')) AS integers,
    count(*) FILTER (regexp_full_match(value, '-?\d+\.\d+|NaN')) AS decimals,
    count(*) FILTER (
        regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0
    ) AS dates,
    count(value) - empties - integers - decimals - dates AS others,
    CASE count(value) - empties
        WHEN 0 THEN 'string'
        WHEN integers THEN 'bigint'
        WHEN integers + decimals THEN 'double'
        WHEN dates THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY table_name, file_name, position, column_name
