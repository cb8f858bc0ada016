-- needs: staged
WITH suppliers AS (
    SELECT psc_group, action_year, supplier_name, sum(obligation_amount) AS net,
        sum(if(is_not_competed, obligation_amount, 0)) AS uncompeted
    FROM staged GROUP BY 1, 2, 3
), years AS (
    SELECT psc_group, action_year, sum(net) AS total, sum(uncompeted) AS uncompeted,
        first(supplier_name ORDER BY net DESC, supplier_name) AS leader,
        list_sum(max(net, 2)) AS top_two
    FROM suppliers GROUP BY 1, 2
)
SELECT y.psc_group, y.action_year AS fiscal_year, y.total::DECIMAL(28, 2) AS net_obligation,
    y.total / base.total - 1 AS growth_since_2018,
    y.total / earlier.total - 1 AS growth_on_prior_year,
    y.uncompeted / nullif(y.total, 0) AS not_competed_share, y.leader AS top_supplier,
    y.top_two / nullif(y.total, 0) AS top_two_share
FROM years y
LEFT JOIN years base ON base.psc_group = y.psc_group AND base.action_year = 2018 AND base.total > 0
LEFT JOIN years earlier ON earlier.psc_group = y.psc_group
    AND earlier.action_year = y.action_year - 1 AND earlier.total > 0
