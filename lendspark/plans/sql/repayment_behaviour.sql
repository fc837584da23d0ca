-- Per-loan installment behaviour over distinct repayment rows.
WITH r AS (SELECT DISTINCT * FROM repayment_history)
SELECT loan_id, customer_id,
       count(*) AS total_installments_due,
       count(*) FILTER (WHERE amount_paid > 0) AS installments_paid,
       count(*) FILTER (WHERE is_late) AS late_payment_count,
       count(*) FILTER (WHERE is_partial) AS partial_payment_count,
       count(*) FILTER (WHERE amount_paid = 0 AND payment_date IS NULL) AS missed_payment_count,
       count(*) FILTER (WHERE lower(replace(regexp_replace(payment_method, '^\s+|\s+$', '', 'g'), '-', ' ')) = 'auto debit') AS auto_debit_count,
       round(count(*) FILTER (WHERE is_late) / count(*)::DOUBLE, 4) AS late_payment_ratio,
       round(count(*) FILTER (WHERE is_partial) / count(*)::DOUBLE, 4) AS partial_payment_ratio,
       round(count(*) FILTER (WHERE lower(replace(regexp_replace(payment_method, '^\s+|\s+$', '', 'g'), '-', ' ')) = 'auto debit') / count(*)::DOUBLE, 4) AS auto_debit_ratio,
       round(avg(days_past_due), 2) AS avg_dpd,
       round(stddev_samp(days_past_due), 2) AS std_dpd,
       max(days_past_due) AS max_dpd,
       CASE WHEN max(days_past_due) >= 60 THEN 1 ELSE 0 END AS ever_60_plus_dpd,
       CASE WHEN max(days_past_due) >= 90 THEN 1 ELSE 0 END AS ever_90_plus_dpd,
       round(avg(amount_paid::DOUBLE), 2) AS avg_payment_amount,
       round(sum(amount_paid)::DOUBLE, 2) AS total_amount_paid,
       round(avg(CASE WHEN amount_due > 0 THEN amount_paid::DOUBLE / amount_due::DOUBLE ELSE 1 END), 4) AS avg_payment_to_due_ratio,
       max(payment_date) AS last_payment_date,
       min(due_date) FILTER (WHERE is_late) AS first_late_date,
       max(due_date) FILTER (WHERE is_late) AS last_late_date
FROM r GROUP BY loan_id, customer_id
