-- needs: dim_supplier
SELECT supplier_name,
    row_number() OVER (ORDER BY net DESC, supplier_name)::INTEGER AS supplier_rank,
    parent_uei_count, recipient_name_count, net::DECIMAL(28, 2) AS net_obligation
FROM (SELECT supplier_name, sum(obligation_amount) AS net FROM staged GROUP BY ALL)
JOIN dim_supplier USING (supplier_name)
QUALIFY supplier_rank <= 200
