-- Latest version of each model family ranked by held-out AUC.
WITH v AS (
  SELECT *, substr(version, 2)::INTEGER AS n FROM model_versions WHERE regexp_matches(version, '^v[0-9]+$')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY n DESC) AS rn FROM v) WHERE rn = 1),
m AS (SELECT model_name, version, metrics['auc_roc'] AS auc_roc, metrics['auc_pr'] AS auc_pr,
             metrics['ks_statistic'] AS ks_statistic, metrics['gini'] AS gini, metrics['cv_auc'] AS cv_auc,
             metrics['f1_score'] AS f1_score FROM latest),
r AS (SELECT *, row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model_name) AS rank FROM m)
SELECT rank::INTEGER AS rank, model_name, version, auc_roc, auc_pr, ks_statistic, gini, cv_auc, f1_score,
       rank = 1 AS is_champion,
       CASE WHEN auc_roc IS NULL THEN NULL WHEN auc_roc > 0.85 THEN 3 WHEN auc_roc > 0.75 THEN 2 ELSE 1 END AS auc_stars,
       CASE WHEN ks_statistic IS NULL THEN NULL WHEN ks_statistic > 0.40 THEN 'Good' ELSE 'Moderate' END AS ks_rating
FROM r
