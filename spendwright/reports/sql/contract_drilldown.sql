-- needs: contract_risk_summary
SELECT contract_key, award_piid, supplier_name, psc_group, c.psc_description, acquisition_program,
    pricing_type, extent_competed, net_obligation, modification_count, end_date_movement_days,
    first_action_date, latest_end_date, permalink
FROM contract_risk_summary c JOIN dim_product_service USING (psc_code)
WHERE abs(net_obligation) >= 1000000
    AND extent_competed IN ('NOT COMPETED', 'NOT AVAILABLE FOR COMPETITION')
