-- Width, data lines and missing required columns of each landed file.
WITH files AS (
    SELECT feed, file_name,
        max(regexp_replace(line_text, '^\x{FEFF}', '')) FILTER (line_no = 1) AS header,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM landing_lines GROUP BY ALL
), named AS (
    SELECT *,
        if(
            header <> '' AND regexp_full_match(header || ',', '(("([^"]|"")*"|[^",]*),)*'),
            list_transform(
                regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda name: if(name LIKE '"%', replace(name[2:-2], '""', '"'), name)
            ),
            []
        ) AS names,
        CASE feed
            WHEN 'tape' THEN ['loan_amnt', 'funded_amnt', 'int_rate', 'grade', 'loan_status']
            WHEN 'applications' THEN [
                'person_age', 'person_income', 'person_home_ownership', 'person_emp_length', 'loan_intent',
                'loan_grade', 'loan_amnt', 'loan_int_rate', 'loan_status', 'loan_percent_income',
                'cb_person_default_on_file', 'cb_person_cred_hist_length'
            ]
            ELSE []
        END AS required
    FROM files
)
SELECT feed, file_name, len(names)::INT AS n_columns, data_lines,
    array_to_string(list_sort(list_filter(required, lambda name: NOT list_contains(names, name))), ',')
        AS missing_columns,
    missing_columns = '' AND data_lines > 0 AS passed
FROM named
