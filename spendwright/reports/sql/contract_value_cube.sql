-- needs: contract_risk_summary
WITH large AS (
    SELECT category_name AS category, supplier_name AS supplier,
        coalesce(acquisition_program, '(none)') AS program, extent_competed AS extent,
        net_obligation
    FROM contract_risk_summary WHERE abs(net_obligation) >= 1000000
)
SELECT coalesce(category, '(all)') AS category_name, coalesce(supplier, '(all)') AS supplier_name,
    coalesce(program, '(all)') AS acquisition_program, coalesce(extent, '(all)') AS extent_competed,
    count(*) AS contract_count, sum(net_obligation)::DECIMAL(28, 2) AS contract_value
FROM large GROUP BY CUBE (category, supplier, program, extent) HAVING count(*) > 0
