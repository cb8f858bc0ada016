-- needs: numbered_actions, stage_transaction_attributes
WITH totals AS (
    SELECT award_key, sum(obligation_amount)::DECIMAL(28, 2) AS net, count(*) AS actions,
        count(*) FILTER (is_modification) AS modifications,
        NOT bool_and(is_modification) AS has_base, max(acquisition_program) AS program
    FROM staged GROUP BY award_key
)
SELECT t.award_key AS contract_key, f.source.award_id_piid AS award_piid,
    f.source.parent_award_id_piid AS parent_award_piid, md5(l.supplier_name) AS supplier_key,
    l.psc_code AS psc_key, f.source.award_type AS award_type,
    l.source.type_of_contract_pricing AS pricing_type, l.extent_competed, l.is_not_competed,
    l.offers_received, t.program AS acquisition_program, f.action_date AS first_action_date,
    l.action_date AS last_action_date, fa.performance_start_date,
    f.end_date AS first_recorded_end_date, l.end_date AS latest_end_date,
    (l.end_date - f.end_date)::INTEGER AS end_date_movement_days,
    f.obligation_amount AS first_action_obligation, t.net AS net_obligation,
    la.current_total_value_of_award, la.potential_total_value_of_award, t.actions AS action_count,
    t.modifications AS modification_count, t.has_base AS has_base_action_in_window,
    f.source.usaspending_permalink AS permalink
FROM totals t
JOIN numbered_actions f ON f.award_key = t.award_key AND f.action_number = 1
JOIN numbered_actions l ON l.award_key = t.award_key AND l.action_number = t.actions
JOIN stage_transaction_attributes fa ON fa.transaction_key = f.transaction_key
JOIN stage_transaction_attributes la ON la.transaction_key = l.transaction_key
