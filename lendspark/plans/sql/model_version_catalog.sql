-- Registered versions in numeric order with the latest marked and the next name.
WITH v AS (
  SELECT *, CASE WHEN regexp_matches(version, '^v[0-9]+$') THEN substr(version, 2)::INTEGER END AS version_number
  FROM model_versions),
m AS (SELECT max(version_number) AS top FROM v)
SELECT version, version_number, model_name, created_at, metrics['auc_roc'] AS auc_roc, optimal_threshold,
       file_size_bytes, coalesce(version_number = top, false) AS is_latest,
       'v' || (coalesce(top, 0) + 1)::VARCHAR AS next_version
FROM v, m
