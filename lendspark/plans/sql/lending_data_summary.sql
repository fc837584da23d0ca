-- Row counts of the raw tables, distinct customers, loans by label and the default rate.
SELECT (SELECT count(*) FROM borrowers) AS borrower_rows,
       (SELECT count(*) FROM bureau_reports) AS bureau_rows,
       (SELECT count(*) FROM loan_applications) AS loan_rows,
       (SELECT count(*) FROM repayment_history) AS repayment_rows,
       (SELECT count(DISTINCT customer_id) FROM borrowers) AS distinct_customers,
       count(*) FILTER (WHERE is_default) AS defaults,
       count(*) FILTER (WHERE NOT is_default) AS non_defaults,
       count(*) FILTER (WHERE is_default IS NULL) AS unlabelled,
       CASE WHEN count(is_default) > 0
            THEN round(count(*) FILTER (WHERE is_default) / count(is_default)::DOUBLE, 4) END AS default_rate
FROM loan_applications
