-- needs: numbered_actions
SELECT a.transaction_key, a.award_key, a.action_date, earlier.supplier_name AS old_supplier,
    a.supplier_name AS new_supplier,
    a.source.recipient_uei = earlier.source.recipient_uei AS same_contractor,
    worth.as_amount AS current_total_value_of_award
FROM numbered_actions a
JOIN numbered_actions earlier
    ON earlier.award_key = a.award_key AND earlier.action_number = a.action_number - 1
LEFT JOIN readable_values worth ON worth.raw = a.source.current_total_value_of_award
WHERE a.supplier_name != earlier.supplier_name AND a.parent_uei != earlier.parent_uei
