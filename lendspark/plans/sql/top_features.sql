-- Ten most important features of every registered version.
WITH f AS (
  SELECT version, u.fi.feature AS feature, u.fi.importance AS importance
  FROM model_versions, unnest(feature_importance) AS u(fi)),
g AS (SELECT *, sum(importance) OVER (PARTITION BY version) AS total,
             row_number() OVER (PARTITION BY version ORDER BY importance DESC, feature) AS rank
      FROM f WHERE importance IS NOT NULL)
SELECT version, rank::INTEGER AS rank, feature, importance,
       CASE WHEN total <> 0 THEN importance / total END AS importance_normalized
FROM g WHERE rank <= 10
