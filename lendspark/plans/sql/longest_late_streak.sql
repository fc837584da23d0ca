-- Longest run of consecutive late installment numbers per loan.
WITH late AS (SELECT DISTINCT loan_id, installment_number FROM repayment_history WHERE is_late),
isl AS (SELECT loan_id, installment_number,
               installment_number - row_number() OVER (PARTITION BY loan_id ORDER BY installment_number) AS g
        FROM late),
runs AS (SELECT loan_id, count(*) AS len, min(installment_number) AS start FROM isl GROUP BY loan_id, g)
SELECT loan_id, max(len) AS max_consecutive_late_payments,
       arg_min(start, (-len, start))::INTEGER AS streak_start
FROM runs GROUP BY loan_id
