-- The readable lines of the landed tape files that have every required column, typed.
WITH lines AS (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM landing_lines WHERE feed = 'tape'
), parsed AS (
    SELECT line_id, file_name, line_no,
        list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM lines
    WHERE text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
), matched AS (
    SELECT line.line_id, header.fields AS names,
        list_transform(line.fields, lambda field: if(field IN ('', 'NULL', 'null', 'n/a', 'N/A'), NULL, field)) AS cells
    FROM parsed AS line JOIN parsed AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND len(line.fields) = len(header.fields)
)
SELECT line_id,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'loan_amnt')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS loan_amnt,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'funded_amnt')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS funded_amnt,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'int_rate')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS int_rate,
    cells[list_position(names, 'grade')] AS grade,
    cells[list_position(names, 'loan_status')] AS loan_status,
    cells[list_position(names, 'emp_title')] AS emp_title,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'annual_inc')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS annual_inc,
    try_strptime(
        regexp_extract(cells[list_position(names, 'issue_d')], '^(\d{4}-\d\d-\d\d|[A-Z][a-z]{2}-\d{4})$'),
        ['%Y-%m-%d', '%b-%Y']
    )::DATE AS issue_d,
    try_strptime(
        regexp_extract(cells[list_position(names, 'earliest_cr_line')], '^(\d{4}-\d\d-\d\d|[A-Z][a-z]{2}-\d{4})$'),
        ['%Y-%m-%d', '%b-%Y']
    )::DATE AS earliest_cr_line,
    try_strptime(
        regexp_extract(cells[list_position(names, 'last_pymnt_d')], '^(\d{4}-\d\d-\d\d|[A-Z][a-z]{2}-\d{4})$'),
        ['%Y-%m-%d', '%b-%Y']
    )::DATE AS last_pymnt_d,
    try_strptime(
        regexp_extract(cells[list_position(names, 'next_pymnt_d')], '^(\d{4}-\d\d-\d\d|[A-Z][a-z]{2}-\d{4})$'),
        ['%Y-%m-%d', '%b-%Y']
    )::DATE AS next_pymnt_d
FROM matched
WHERE list_has_all(names, ['loan_amnt', 'funded_amnt', 'int_rate', 'grade', 'loan_status'])
