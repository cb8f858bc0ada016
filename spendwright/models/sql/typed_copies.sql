-- needs: readable_values
SELECT t AS source,
    t.contract_transaction_unique_key AS transaction_key,
    t.contract_award_unique_key AS award_key,
    acted.as_day AS action_date,
    reported_year.as_year AS fiscal_year,
    obligated.as_amount AS obligation_amount,
    t.product_or_service_code AS psc_code,
    left(psc_code, CASE WHEN regexp_matches(psc_code, '^[B-Z]') THEN 1 ELSE 2 END) AS psc_group,
    ending.as_day AS end_date,
    coalesce(t.recipient_parent_uei, t.recipient_uei) AS parent_uei,
    upper(trim(coalesce(t.recipient_parent_name, t.recipient_name), ' ')) AS reported_name,
    modified.as_instant AS last_modified_at,
    timezone('UTC', first_report.as_instant)::DATE AS first_report_day,
    t._source_file,
    t._loaded_at,
    concat_ws(',',
        CASE WHEN award_key IS NULL THEN 'award_key' END,
        CASE WHEN acted.as_day IS NULL THEN 'action_date' END,
        CASE WHEN obligation_amount IS NULL THEN 'obligation_amount' END,
        CASE WHEN psc_code IS NULL THEN 'psc_code' END,
        CASE WHEN parent_uei IS NULL THEN 'parent_uei' END,
        CASE WHEN reported_name IS NULL THEN 'reported_name' END) AS reasons
FROM contract_transactions t
LEFT JOIN readable_values acted ON acted.raw = t.action_date
LEFT JOIN readable_values reported_year ON reported_year.raw = t.action_date_fiscal_year
LEFT JOIN readable_values obligated ON obligated.raw = t.federal_action_obligation
LEFT JOIN readable_values ending ON ending.raw = t.period_of_performance_current_end_date
LEFT JOIN readable_values modified ON modified.raw = t.last_modified_date
LEFT JOIN readable_values first_report ON first_report.raw = t.initial_report_date
