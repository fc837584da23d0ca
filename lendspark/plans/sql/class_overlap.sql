-- Credit score and DTI per label, loans joined to the latest bureau pull.
WITH lp AS (
  SELECT customer_id, credit_score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) AS rn
    FROM bureau_reports) WHERE rn = 1)
SELECT l.is_default, count(*) AS loans,
       avg(s.credit_score::DOUBLE) AS mean_credit_score, stddev_samp(s.credit_score::DOUBLE) AS sd_credit_score,
       avg(l.dti_ratio::DOUBLE) AS mean_dti, stddev_samp(l.dti_ratio::DOUBLE) AS sd_dti
FROM loan_applications l LEFT JOIN lp s USING (customer_id)
WHERE l.is_default IS NOT NULL GROUP BY l.is_default
