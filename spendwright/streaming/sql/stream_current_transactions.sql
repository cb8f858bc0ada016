-- needs: current_copies
SELECT transaction_key, award_key, action_date, obligation_amount, last_modified_at, _source_file,
    _loaded_at
FROM current_copies
