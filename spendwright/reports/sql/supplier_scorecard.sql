-- needs: named_rows
SELECT action_year AS fiscal_year, category_name, supplier_name,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    net_obligation / nullif(sum(net_obligation) OVER (PARTITION BY action_year, category_name), 0)
        AS supplier_share,
    sum(if(is_not_competed, obligation_amount, 0)) / nullif(net_obligation, 0)
        AS not_competed_share,
    count(*) FILTER (is_modification) AS modifications
FROM named_rows GROUP BY action_year, category_name, supplier_name
