-- needs: staged
SELECT supplier_name, fiscal_year, sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation
FROM staged GROUP BY ALL HAVING abs(net_obligation) >= 50000000
