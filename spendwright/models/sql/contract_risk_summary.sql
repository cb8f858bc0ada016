-- needs: dim_contract, dim_supplier, dim_product_service
SELECT contract_key, award_piid, supplier_name, psc_code, psc_description, category_name,
    acquisition_program, award_type, pricing_type, extent_competed, is_not_competed,
    offers_received, c.first_action_date, c.last_action_date, first_recorded_end_date,
    latest_end_date, end_date_movement_days, first_action_obligation, net_obligation,
    (net_obligation - first_action_obligation)::DECIMAL(28, 2)
        AS obligation_change_since_first_action,
    action_count, modification_count, has_base_action_in_window, permalink
FROM dim_contract c JOIN dim_supplier USING (supplier_key) JOIN dim_product_service USING (psc_key)
