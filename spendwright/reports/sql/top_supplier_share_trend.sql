-- needs: named_rows
WITH years AS (
    SELECT coalesce(n.category_name, '(all)') AS category_name, supplier_name,
        action_year AS fiscal_year, sum(obligation_amount) AS net
    FROM named_rows n GROUP BY supplier_name, action_year, ROLLUP (n.category_name)
), totalled AS (
    SELECT *, sum(net) OVER (PARTITION BY category_name, supplier_name) AS overall,
        sum(net) OVER (PARTITION BY category_name, fiscal_year) AS market
    FROM years
)
SELECT category_name, supplier_name, fiscal_year,
    dense_rank() OVER (PARTITION BY category_name ORDER BY overall DESC, supplier_name)::INTEGER
        AS overall_rank,
    net::DECIMAL(28, 2) AS net_obligation, net / nullif(market, 0) AS supplier_share
FROM totalled QUALIFY overall_rank <= 6
