-- needs: named_rows
WITH nets AS (
    SELECT coalesce('FY' || action_year, '(all)') AS fiscal_year_label,
        coalesce(n.category_name, '(all)') AS category_name, supplier_name,
        sum(obligation_amount) AS net
    FROM named_rows n GROUP BY supplier_name, CUBE (action_year, n.category_name)
)
SELECT fiscal_year_label, category_name,
    row_number() OVER (slice ORDER BY net DESC, supplier_name)::INTEGER AS supplier_rank,
    supplier_name, net::DECIMAL(28, 2) AS net_obligation,
    net / nullif(sum(net) OVER slice, 0) AS supplier_share
FROM nets
WINDOW slice AS (PARTITION BY fiscal_year_label, category_name)
QUALIFY supplier_rank <= 15
