-- needs: current_copies
SELECT c.*,
    coalesce((
        SELECT r.supplier_name FROM supplier_ownership r
        WHERE r.reported_parent_name = c.reported_name AND r.supplier_name IS NOT NULL
            AND r.valid_from <= c.action_date AND c.action_date < r.valid_to
        ORDER BY r.valid_from DESC, r.supplier_name LIMIT 1), c.reported_name) AS supplier_name,
    date_trunc('month', c.action_date)::DATE AS action_month,
    (year(c.action_date) + (month(c.action_date) >= 10)::INTEGER)::INTEGER AS action_year,
    c.source.modification_number != '0' AS is_modification,
    list_contains(
        ['NOT COMPETED', 'NOT COMPETED UNDER SAP', 'NOT AVAILABLE FOR COMPETITION'],
        c.source.extent_competed) IS TRUE AS is_not_competed,
    upper(trim(c.source.recipient_name, ' ')) AS recipient_name,
    CASE WHEN NOT regexp_matches(c.psc_code, '^(14|15|16|17|18|28)') THEN 'industry only'
        WHEN starts_with(c.source.naics_code, '3364') THEN 'product and industry'
        ELSE 'product only' END AS scope_basis,
    CASE WHEN trim(c.source.extent_competed, ' ') != '' THEN trim(c.source.extent_competed, ' ')
        ELSE 'NOT REPORTED' END AS extent_competed,
    offers.as_whole AS offers_received,
    nullif(upper(trim(c.source.dod_acquisition_program_description, ' ')), 'NONE')
        AS acquisition_program
FROM current_copies c
LEFT JOIN readable_values offers ON offers.raw = c.source.number_of_offers_received
WHERE c.reasons = ''
