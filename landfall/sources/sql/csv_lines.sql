-- Every delivered CSV line with its unquoted fields, which are null if the quoting is broken.
SELECT
    table_name,
    file_name,
    line_no,
    line_text,
    CASE WHEN regexp_full_match(line_text || sep, '(' || field || sep || ')+')
        THEN list_transform(
            regexp_extract_all(line_text || sep, field || sep, 1),
            lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        )
    END AS fields
FROM (
    SELECT *, replace('("(?:[^"]|"")*"|(?:[^"_]|"[^"_]*")*)', '_', sep) AS field
    FROM (
        SELECT 'arrival_csv_lines' AS table_name, ',' AS sep, * FROM arrival_csv_lines
        UNION ALL SELECT 'temperature_csv_lines', ',', * FROM temperature_csv_lines
        UNION ALL SELECT 'demographics_csv_lines', ';', * FROM demographics_csv_lines
    )
)
