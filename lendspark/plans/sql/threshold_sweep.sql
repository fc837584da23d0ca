-- Confusion counts, cost and rates of the logistic scorecard at thresholds 0.05 .. 0.95.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY coalesce(updated_at, created_at) DESC) AS rn
                 FROM borrowers) WHERE rn = 1),
lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) AS rn
                 FROM bureau_reports) WHERE rn = 1),
x AS (
  SELECT l.loan_id, l.is_default, l.dti_ratio::DOUBLE AS d, c.annual_income::DOUBLE AS i, c.age::DOUBLE AS a,
         s.credit_score::DOUBLE AS s, s.overdue_30_count AS o30, s.overdue_90_count AS o90,
         c.years_employed::DOUBLE AS y,
         CASE lower(replace(regexp_replace(c.employment_type, '^\s+|\s+$', '', 'g'), '-', ' '))
           WHEN 'unemployed' THEN 'Unemployed' WHEN 'freelance' THEN 'Freelance' WHEN 'salaried' THEN 'Salaried'
           WHEN 'self employed' THEN 'Self-Employed' WHEN 'business' THEN 'Business'
           ELSE regexp_replace(c.employment_type, '^\s+|\s+$', '', 'g') END AS emp,
         CASE lower(replace(regexp_replace(l.loan_type, '^\s+|\s+$', '', 'g'), '-', ' '))
           WHEN 'personal' THEN 'Personal' WHEN 'home' THEN 'Home' WHEN 'auto' THEN 'Auto'
           WHEN 'education' THEN 'Education' WHEN 'business' THEN 'Business'
           WHEN 'credit card' THEN 'Credit Card' WHEN 'gold' THEN 'Gold'
           ELSE regexp_replace(l.loan_type, '^\s+|\s+$', '', 'g') END AS lt
  FROM loan_applications l JOIN cur c USING (customer_id) LEFT JOIN lp s USING (customer_id)),
z AS (
  SELECT loan_id, is_default,
         -1 - (s - 600) / 150 + 0.8 * (d - 0.3) / 0.15
         + CASE WHEN i > 0 THEN -0.5 * (ln(i) - 13) / 1.5 END
         + 0.5 * CASE WHEN emp = 'Unemployed' THEN 2.0 WHEN emp = 'Freelance' THEN 0.8
                      WHEN y < 1 THEN 0.5 ELSE 0.0 END
         + 0.35 * CASE WHEN lt = 'Personal' THEN 0.5 WHEN lt = 'Credit Card' THEN 0.4
                       WHEN lt = 'Business' THEN 0.3 WHEN lt = 'Home' THEN -0.3 ELSE 0.0 END
         + 0.45 * CASE WHEN o30 IS NULL OR o90 IS NULL THEN NULL
                       ELSE least(greatest(0.12 * o30 + 0.25 * o90, 0), 1.5) END
         - 0.15 * (a - 35) / 12 AS logit
  FROM x),
p AS (SELECT is_default::INTEGER AS label, 1 / (1 + exp(-logit)) AS p FROM z
      WHERE logit IS NOT NULL AND is_default IS NOT NULL),
t AS (SELECT k / 100.0 AS threshold FROM range(5, 96) AS r(k)),
c AS (SELECT t.threshold,
             count(*) FILTER (WHERE p >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE p >= threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE p < threshold AND label = 1) AS fn,
             count(*) FILTER (WHERE p < threshold AND label = 0) AS tn
      FROM t, p GROUP BY t.threshold)
SELECT threshold::DOUBLE AS threshold, tp, fp, fn, tn, (fn * 100000 + fp * 10000) AS total_cost,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0 END AS f1
FROM c
