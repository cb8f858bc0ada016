-- needs: fact_transactions
WITH earlier AS (
    FROM contract_transactions WHERE _loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), published AS (
    WITH contract_transactions AS (FROM earlier)
    SELECT 'date_key' AS key_name, date_key::VARCHAR AS key_value FROM {{dim_date}}
    UNION ALL SELECT 'supplier_key', supplier_key FROM {{dim_supplier}}
    UNION ALL SELECT 'psc_key', psc_key FROM {{dim_product_service}}
    UNION ALL SELECT 'agency_key', agency_key FROM {{dim_agency}}
    UNION ALL SELECT 'location_key', location_key FROM {{dim_location}}
    UNION ALL SELECT 'contract_key', contract_key FROM {{dim_contract}}
), used AS (
    UNPIVOT (SELECT COLUMNS('_key$')::VARCHAR, obligation_amount FROM fact_transactions)
    ON date_key, supplier_key, psc_key, agency_key, location_key, contract_key
    INTO NAME key_name VALUE key_value
)
SELECT key_name, key_value, count(*) AS fact_rows,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation
FROM used ANTI JOIN published USING (key_name, key_value) GROUP BY 1, 2
