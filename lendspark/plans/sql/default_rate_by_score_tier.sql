-- Labelled loans with the customer's latest bureau pull, grouped by credit-score tier.
WITH lp AS (
  SELECT customer_id, credit_score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) AS rn
    FROM bureau_reports) WHERE rn = 1),
t AS (
  SELECT l.loan_amount, l.is_default,
         CASE WHEN s.credit_score >= 750 THEN 'Excellent' WHEN s.credit_score >= 700 THEN 'Good'
              WHEN s.credit_score >= 650 THEN 'Fair' WHEN s.credit_score >= 550 THEN 'Poor'
              ELSE 'Very_Poor' END AS credit_score_tier
  FROM loan_applications l LEFT JOIN lp s USING (customer_id)
  WHERE l.is_default IS NOT NULL)
SELECT credit_score_tier, count(*) AS loans, count(*) FILTER (WHERE is_default) AS defaults,
       round(count(*) FILTER (WHERE is_default) / count(*)::DOUBLE, 4) AS default_rate,
       sum(loan_amount) AS exposure,
       coalesce(sum(loan_amount) FILTER (WHERE is_default), 0) AS defaulted_exposure
FROM t GROUP BY credit_score_tier
