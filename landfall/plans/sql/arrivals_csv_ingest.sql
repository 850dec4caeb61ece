-- uses: csv_lines, number_patterns
WITH records AS (
    SELECT
        body.file_name,
        (SELECT p FROM number_patterns p) AS p,
        map_from_entries(list_transform(
            list_distinct(names),
            lambda name: (name, nullif(body.fields[list_position(names, name)], ''))
        )) AS f
    FROM csv_lines body
    JOIN (
        SELECT table_name, file_name, list_transform(fields, lambda name: lower(name)) AS names
        FROM csv_lines
        WHERE line_no = 1
    ) USING (table_name, file_name)
    WHERE table_name = 'arrival_csv_lines' AND line_no <> 1 AND len(body.fields) = len(names)
)
SELECT
    file_name,
    try_cast(split_part(f['cicid'], '.', 1) AS BIGINT) AS cicid,
    nullif(try_cast(f['i94yr'] AS DOUBLE), 'NaN') AS i94yr,
    nullif(try_cast(f['i94mon'] AS DOUBLE), 'NaN') AS i94mon,
    nullif(try_cast(f['i94cit'] AS DOUBLE), 'NaN') AS i94cit,
    nullif(try_cast(f['i94res'] AS DOUBLE), 'NaN') AS i94res,
    f['i94port'] AS i94port,
    nullif(try_cast(f['arrdate'] AS DOUBLE), 'NaN') AS arrdate,
    nullif(try_cast(f['i94mode'] AS DOUBLE), 'NaN') AS i94mode,
    f['i94addr'] AS i94addr,
    nullif(try_cast(f['depdate'] AS DOUBLE), 'NaN') AS depdate,
    nullif(try_cast(f['i94bir'] AS DOUBLE), 'NaN') AS i94bir,
    nullif(try_cast(f['i94visa'] AS DOUBLE), 'NaN') AS i94visa,
    nullif(try_cast(f['count'] AS DOUBLE), 'NaN') AS "count",
    f['dtadfile'] AS dtadfile,
    f['visapost'] AS visapost,
    f['occup'] AS occup,
    f['entdepa'] AS entdepa,
    f['entdepd'] AS entdepd,
    f['entdepu'] AS entdepu,
    f['matflag'] AS matflag,
    nullif(try_cast(f['biryear'] AS DOUBLE), 'NaN') AS biryear,
    f['dtaddto'] AS dtaddto,
    f['gender'] AS gender,
    f['insnum'] AS insnum,
    f['airline'] AS airline,
    try_cast(split_part(f['admnum'], '.', 1) AS BIGINT) AS admnum,
    f['fltno'] AS fltno,
    f['visatype'] AS visatype
FROM records
WHERE list_bool_and(list_transform(
        ['i94yr', 'i94mon', 'i94cit', 'i94res', 'arrdate', 'i94mode', 'depdate', 'i94bir',
            'i94visa', 'count', 'biryear'],
        lambda name: regexp_full_match(coalesce(f[name], ''), p.double_pattern)
    ))
    AND list_bool_and(list_transform(
        [coalesce(f['cicid'], ''), coalesce(f['admnum'], '')],
        lambda id: regexp_full_match(id, p.id_pattern) AND (
            try_cast(split_part(id, '.', 1) AS BIGINT) IS NOT NULL OR NOT regexp_matches(id, '\d')
        )
    ))
