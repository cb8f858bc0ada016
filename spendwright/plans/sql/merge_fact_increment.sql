-- needs: fact_transactions
WITH earlier AS (
    FROM contract_transactions WHERE _loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), stored AS (
    WITH contract_transactions AS (FROM earlier) FROM {{fact_transactions}}
), versions AS (
    SELECT transaction_key, is_new, struct_pack(
        contract_key, supplier_key, psc_key, date_key, is_not_competed, obligation_amount, end_date,
        end_date_moved_days) AS fields
    FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM fact_transactions)
)
SELECT transaction_key,
    CASE WHEN bool_and(is_new) THEN 'insert' WHEN NOT bool_or(is_new) THEN 'delete'
        WHEN count(DISTINCT fields) > 1 THEN 'update' ELSE 'same' END AS change,
    unnest(last(fields ORDER BY is_new))
FROM versions GROUP BY 1
