-- Labelled loans by canonical loan type, rate tier and term band.
WITH t AS (
  SELECT CASE lower(replace(regexp_replace(loan_type, '^\s+|\s+$', '', 'g'), '-', ' '))
           WHEN 'personal' THEN 'Personal' WHEN 'home' THEN 'Home' WHEN 'auto' THEN 'Auto'
           WHEN 'education' THEN 'Education' WHEN 'business' THEN 'Business'
           WHEN 'credit card' THEN 'Credit Card' WHEN 'gold' THEN 'Gold'
           ELSE regexp_replace(loan_type, '^\s+|\s+$', '', 'g') END AS loan_type,
         CASE WHEN interest_rate <= 10 THEN 'Prime' WHEN interest_rate <= 15 THEN 'Near_Prime'
              WHEN interest_rate <= 20 THEN 'Subprime' ELSE 'Deep_Subprime' END AS rate_tier,
         CASE WHEN loan_term_months <= 12 THEN 'Short' WHEN loan_term_months <= 60 THEN 'Medium'
              WHEN loan_term_months <= 120 THEN 'Long' ELSE 'Very_Long' END AS term_bucket,
         is_default, loan_amount
  FROM loan_applications WHERE is_default IS NOT NULL)
SELECT loan_type, rate_tier, term_bucket, count(*) AS loans, count(*) FILTER (WHERE is_default) AS defaults,
       round(count(*) FILTER (WHERE is_default) / count(*)::DOUBLE, 4) AS default_rate, sum(loan_amount) AS exposure
FROM t GROUP BY ALL
