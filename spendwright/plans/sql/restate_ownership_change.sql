-- needs: staged
WITH earlier AS (
    FROM supplier_ownership WHERE valid_from < DATE '2022-01-01'
), stored AS (
    WITH supplier_ownership AS (FROM earlier)
    SELECT transaction_key, supplier_name AS old_supplier FROM {{staged}}
)
SELECT old_supplier, supplier_name AS new_supplier, action_year AS fiscal_year,
    count(*) AS transactions, count(DISTINCT award_key) AS awards,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation
FROM staged JOIN stored USING (transaction_key) WHERE old_supplier != supplier_name GROUP BY 1, 2, 3
