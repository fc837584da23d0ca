-- Installments whose recorded flags disagree with the payment facts.
WITH r AS (SELECT DISTINCT * FROM repayment_history),
c AS (
  SELECT repayment_id, loan_id, list_sort(list_filter([
    CASE WHEN is_late <> (days_past_due > 0) THEN 'late_flag' END,
    CASE WHEN is_partial <> (amount_paid::DOUBLE < 0.95 * amount_due::DOUBLE) THEN 'partial_flag' END,
    CASE WHEN payment_date IS NOT NULL AND (payment_date - due_date) <> days_past_due THEN 'payment_gap' END,
    CASE WHEN payment_date IS NULL AND amount_paid > 0 THEN 'unpaid_amount' END], lambda x: x IS NOT NULL)) AS failed_checks
  FROM r)
SELECT repayment_id, loan_id, failed_checks FROM c WHERE len(failed_checks) > 0
