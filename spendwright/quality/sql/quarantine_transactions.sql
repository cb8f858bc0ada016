-- needs: current_copies
SELECT transaction_key, _source_file, reasons, source.action_date AS raw_action_date,
    source.federal_action_obligation AS raw_obligation,
    transaction_key IN (SELECT transaction_key FROM typed_copies WHERE reasons = '')
        AS has_usable_copy
FROM current_copies WHERE reasons != ''
