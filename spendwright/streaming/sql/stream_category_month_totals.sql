-- needs: staged
SELECT psc_group, supplier_name, action_month AS month_start, count(*) AS transactions,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    sum(if(is_not_competed, obligation_amount, 0))::DECIMAL(28, 2) AS not_competed_obligation,
    count(*) FILTER (is_modification) AS modifications
FROM staged GROUP BY 1, 2, 3
