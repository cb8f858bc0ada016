-- needs: current_copies
WITH first_copies AS (
    SELECT *, count(DISTINCT _source_file) OVER (PARTITION BY transaction_key) AS files
    FROM typed_copies
    QUALIFY row_number() OVER (PARTITION BY transaction_key ORDER BY _loaded_at, _source_file) = 1
)
SELECT transaction_key,
    concat_ws(',',
        if(f.source.action_date IS DISTINCT FROM c.source.action_date, 'action_date', NULL),
        if(f.source.extent_competed IS DISTINCT FROM c.source.extent_competed,
            'extent_competed', NULL),
        if(f.source.federal_action_obligation IS DISTINCT FROM c.source.federal_action_obligation,
            'federal_action_obligation', NULL),
        if(f.source.period_of_performance_current_end_date
                IS DISTINCT FROM c.source.period_of_performance_current_end_date,
            'period_of_performance_current_end_date', NULL),
        if(f.psc_code IS DISTINCT FROM c.psc_code, 'product_or_service_code', NULL)
    ) AS changed_fields,
    files, f._source_file AS first_file, c._source_file AS current_file,
    f.obligation_amount AS first_amount, c.obligation_amount AS current_amount,
    current_amount::DECIMAL(27, 2) - first_amount AS amount_change
FROM first_copies f JOIN current_copies c USING (transaction_key)
WHERE changed_fields != ''
