-- Rate priced from the latest bureau score: 12 + (700 - score)/100, 2 dp, within [5, 36].
WITH lp AS (
  SELECT customer_id, credit_score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) AS rn
    FROM bureau_reports) WHERE rn = 1),
p AS (SELECT l.loan_id, s.credit_score, l.interest_rate,
             CASE WHEN s.credit_score IS NULL THEN NULL
                  ELSE least(greatest(round(12 + (700 - s.credit_score::DOUBLE) / 100, 2), 5), 36) END AS priced_rate
      FROM loan_applications l LEFT JOIN lp s USING (customer_id))
SELECT loan_id, credit_score, priced_rate, interest_rate::DOUBLE - priced_rate AS rate_gap FROM p
