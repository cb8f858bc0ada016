-- needs: numbered_actions
SELECT a.transaction_key, a.award_key AS contract_key, md5(a.supplier_name) AS supplier_key,
    md5(a.source.awarding_agency_name || '|' || a.source.awarding_sub_agency_name || '|'
        || concat(a.source.awarding_office_code)) AS agency_key,
    a.psc_code AS psc_key,
    md5(concat(a.source.primary_place_of_performance_country_code, '|',
        a.source.primary_place_of_performance_state_code)) AS location_key,
    a.action_date AS date_key, a.action_month, a.fiscal_year,
    a.source.modification_number AS modification_number, a.is_modification,
    a.source.action_type AS action_type, a.scope_basis, a.is_not_competed, a.obligation_amount,
    a.end_date, (a.end_date - earlier.end_date)::INTEGER AS end_date_moved_days
FROM numbered_actions a
LEFT JOIN numbered_actions earlier
    ON earlier.award_key = a.award_key AND earlier.action_number = a.action_number - 1
