-- Zero-based percentile position of income and of age over current borrowers.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY coalesce(updated_at, created_at) DESC) AS rn
                 FROM borrowers) WHERE rn = 1)
SELECT customer_id,
       (row_number() OVER (ORDER BY annual_income NULLS FIRST, customer_id) - 1) / count(*) OVER () AS income_rank,
       (row_number() OVER (ORDER BY age NULLS FIRST, customer_id) - 1) / count(*) OVER () AS age_rank
FROM cur
