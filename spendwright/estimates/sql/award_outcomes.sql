-- needs: fact_transactions
SELECT award_key, action_date AS base_date, psc_group,
    EXISTS (
        FROM fact_transactions f
        WHERE f.contract_key = base.award_key AND f.is_modification AND f.end_date_moved_days > 30
            AND f.date_key - base.action_date BETWEEN 0 AND 365) AS extended
FROM staged base WHERE NOT is_modification
QUALIFY row_number() OVER (PARTITION BY award_key ORDER BY action_date, transaction_key) = 1
