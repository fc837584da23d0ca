-- Contractual schedule: one row per loan and installment 1..term.
WITH e AS (
  SELECT loan_id, application_date, loan_term_months AS term,
         CASE WHEN interest_rate IS NULL THEN NULL
              WHEN interest_rate > 0 AND loan_term_months > 0 THEN
                round(loan_amount::DOUBLE * (interest_rate::DOUBLE / 1200)
                      * pow(1 + interest_rate::DOUBLE / 1200, loan_term_months)
                      / (pow(1 + interest_rate::DOUBLE / 1200, loan_term_months) - 1), 2)
              ELSE loan_amount::DOUBLE / greatest(loan_term_months, 1) END AS emi
  FROM loan_applications WHERE loan_term_months >= 1)
SELECT loan_id, i::INTEGER AS installment_number,
       (application_date + to_months(i::INTEGER))::DATE AS due_date, emi AS amount_due,
       CASE WHEN emi IS NULL THEN NULL ELSE round(greatest(emi * (term - i), 0), 2) END AS outstanding_balance
FROM e, generate_series(1, term) AS g(i)
