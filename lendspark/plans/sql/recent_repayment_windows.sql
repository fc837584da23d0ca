-- Mean DPD and late counts over each loan's most recent paid installments.
WITH r AS (SELECT DISTINCT * FROM repayment_history WHERE payment_date IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY loan_id, customer_id
                                   ORDER BY installment_number DESC, repayment_id DESC) AS rk FROM r)
SELECT loan_id, customer_id,
       round(avg(days_past_due) FILTER (WHERE rk <= 3), 2) AS avg_dpd_last_3,
       count(*) FILTER (WHERE rk <= 3 AND is_late) AS late_count_last_3,
       round(avg(days_past_due) FILTER (WHERE rk <= 6), 2) AS avg_dpd_last_6,
       count(*) FILTER (WHERE rk <= 6 AND is_late) AS late_count_last_6,
       round(avg(days_past_due) FILTER (WHERE rk <= 12), 2) AS avg_dpd_last_12,
       count(*) FILTER (WHERE rk <= 12 AND is_late) AS late_count_last_12,
       round(avg(days_past_due) FILTER (WHERE rk <= 3) - avg(days_past_due) FILTER (WHERE rk BETWEEN 4 AND 6), 2) AS dpd_trend_3v6
FROM k GROUP BY loan_id, customer_id
