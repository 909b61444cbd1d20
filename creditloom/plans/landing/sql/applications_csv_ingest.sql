-- The readable lines of the landed application files, typed.
WITH lines AS (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM landing_lines WHERE feed = 'applications'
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
    try_cast(regexp_extract(cells[list_position(names, 'person_age')], '^-?[0-9]+$') AS BIGINT) AS person_age,
    try_cast(regexp_extract(cells[list_position(names, 'person_income')], '^-?[0-9]+$') AS BIGINT) AS person_income,
    cells[list_position(names, 'person_home_ownership')] AS person_home_ownership,
    try_cast(regexp_extract(cells[list_position(names, 'person_emp_length')], '^-?[0-9]+$') AS BIGINT)
        AS person_emp_length,
    cells[list_position(names, 'loan_intent')] AS loan_intent,
    cells[list_position(names, 'loan_grade')] AS loan_grade,
    try_cast(regexp_extract(cells[list_position(names, 'loan_amnt')], '^-?[0-9]+$') AS BIGINT) AS loan_amnt,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'loan_int_rate')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS loan_int_rate,
    cells[list_position(names, 'loan_status')] AS loan_status,
    nullif(try_cast(
        regexp_extract(cells[list_position(names, 'loan_percent_income')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ), 'inf') AS loan_percent_income,
    cells[list_position(names, 'cb_person_default_on_file')] AS cb_person_default_on_file,
    try_cast(regexp_extract(cells[list_position(names, 'cb_person_cred_hist_length')], '^-?[0-9]+$') AS BIGINT)
        AS cb_person_cred_hist_length
FROM matched
