-- Exposure, loss and profitability of the application portfolio.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], loan_grade), 4) / 10 AS lgd_estimate,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
)
SELECT count(*) AS loans, count(*) FILTER (default_flag = 1) AS defaults, avg(default_flag) AS default_rate,
    coalesce(sum(loan_amnt), 0)::DOUBLE AS total_exposure,
    coalesce(sum(loan_amnt * default_flag), 0)::DOUBLE AS default_exposure,
    default_exposure / nullif(total_exposure, 0) AS default_exposure_share,
    avg(loan_amnt) AS avg_exposure,
    avg(loan_amnt) FILTER (default_flag = 1) AS avg_exposure_default,
    avg(loan_amnt) FILTER (default_flag = 0) AS avg_exposure_performing,
    avg(risk_score) AS avg_risk_score, avg(lgd_estimate) AS avg_lgd_estimate,
    coalesce(sum(lgd_estimate * loan_amnt * default_flag), 0) AS default_loss,
    default_loss + coalesce(default_rate * sum(lgd_estimate * loan_amnt * (1 - default_flag)), 0)
        AS blended_expected_loss,
    blended_expected_loss / nullif(loans, 0) AS el_per_loan,
    blended_expected_loss / nullif(total_exposure, 0) AS el_rate,
    coalesce(sum(loan_amnt * loan_int_rate / 100 * (1 - default_flag)), 0) AS revenue,
    revenue - default_loss AS net_result,
    net_result / nullif(total_exposure, 0) AS roa
FROM scored
