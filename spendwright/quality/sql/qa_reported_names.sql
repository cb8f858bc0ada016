-- needs: staged
SELECT fiscal_year, supplier_name, reported_name, parent_uei, recipient_name,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation
FROM staged GROUP BY ALL HAVING abs(net_obligation) >= 50000000
