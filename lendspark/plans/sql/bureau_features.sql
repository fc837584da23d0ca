-- Per-pull bureau features.
SELECT credit_id, customer_id, credit_score,
       CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 700 THEN 'Good'
            WHEN credit_score >= 650 THEN 'Fair' WHEN credit_score >= 550 THEN 'Poor' ELSE 'Very_Poor' END AS credit_score_tier,
       total_accounts, active_accounts,
       CASE WHEN total_accounts > 0 THEN active_accounts::DOUBLE / total_accounts ELSE 0 END AS active_account_ratio,
       overdue_30_count, overdue_60_count, overdue_90_count,
       overdue_30_count + 3 * overdue_60_count + 10 * overdue_90_count AS delinquency_severity_score,
       CASE WHEN overdue_90_count > 0 THEN 1 ELSE 0 END AS has_serious_delinquency,
       CASE WHEN total_credit_limit > 0 THEN
              CASE WHEN current_balance IS NULL THEN NULL
                   ELSE least(current_balance::DOUBLE / total_credit_limit::DOUBLE, 1.0) END
            ELSE 0 END AS credit_utilization,
       CASE WHEN total_credit_limit > 0 AND current_balance::DOUBLE / total_credit_limit::DOUBLE <= 0.30 THEN 'Low'
            WHEN total_credit_limit > 0 AND current_balance::DOUBLE / total_credit_limit::DOUBLE <= 0.60 THEN 'Moderate'
            WHEN total_credit_limit > 0 AND current_balance::DOUBLE / total_credit_limit::DOUBLE <= 0.80 THEN 'High'
            ELSE 'Critical' END AS utilization_bucket,
       enquiries_last_6m,
       CASE WHEN enquiries_last_12m > 0 THEN enquiries_last_6m::DOUBLE / enquiries_last_12m ELSE 0 END AS enquiry_velocity,
       credit_history_length_months,
       CASE WHEN credit_history_length_months < 12 THEN 1 ELSE 0 END AS is_thin_file
FROM bureau_reports
