-- The code and frequency of each label of the tape's categories.
SELECT column_name, coalesce(text, 'nan') AS label,
    row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code, count(*) AS n_rows
FROM loan_tape UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    grade, sub_grade, emp_title, emp_length, home_ownership, verification_status, purpose, addr_state,
    initial_list_status, application_type, collateral_type
))
GROUP BY column_name, label
