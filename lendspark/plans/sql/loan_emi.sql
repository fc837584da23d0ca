-- Recomputed monthly installment and agreement with the stored one.
WITH e AS (
  SELECT loan_id, emi_amount,
         CASE WHEN interest_rate IS NULL THEN NULL
              WHEN interest_rate > 0 AND loan_term_months > 0 THEN
                round(loan_amount::DOUBLE * (interest_rate::DOUBLE / 1200)
                      * pow(1 + interest_rate::DOUBLE / 1200, loan_term_months)
                      / (pow(1 + interest_rate::DOUBLE / 1200, loan_term_months) - 1), 2)
              ELSE loan_amount::DOUBLE / greatest(loan_term_months, 1) END AS computed_emi
  FROM loan_applications)
SELECT loan_id, computed_emi, emi_amount,
       CASE WHEN emi_amount IS NULL OR computed_emi IS NULL THEN NULL
            ELSE abs(emi_amount::DOUBLE - computed_emi) <= 0.01 + 1e-9 END AS emi_matches
FROM e
