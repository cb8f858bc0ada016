-- needs: staged
SELECT transaction_key, award_key, action_date, fiscal_year, obligation_amount, psc_code, psc_group,
    end_date, parent_uei, reported_name, supplier_name, is_modification, is_not_competed,
    _source_file
FROM staged
