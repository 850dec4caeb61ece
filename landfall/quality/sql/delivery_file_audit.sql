-- uses: csv_lines, delivered_airports
WITH classified AS (
    SELECT
        table_name,
        file_name,
        CASE
            WHEN body.line_no = 1 THEN NULL
            WHEN trim(body.line_text, ' ') = '' THEN 'blank'
            WHEN body.line_text = head.line_text THEN 'header'
            WHEN len(body.fields) = len(head.fields) THEN 'good'
            ELSE 'bad'
        END AS class
    FROM csv_lines body
    LEFT JOIN (FROM csv_lines WHERE line_no = 1) head USING (table_name, file_name)
    UNION ALL
    SELECT
        'airport_json_lines',
        file_name,
        CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN decoded THEN 'good' ELSE 'bad' END
    FROM airport_json_lines
    LEFT JOIN (SELECT *, true AS decoded FROM delivered_airports) USING (file_name, line_no)
)
SELECT
    table_name,
    file_name,
    count(class) AS lines,
    count(*) FILTER (class = 'blank') AS blank,
    count(*) FILTER (class = 'header') AS repeated_headers,
    count(*) FILTER (class = 'bad') AS malformed,
    count(*) FILTER (class = 'good') AS well_formed
FROM classified
GROUP BY ALL
