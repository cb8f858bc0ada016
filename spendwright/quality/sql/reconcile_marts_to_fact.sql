-- needs: supplier_monthly_metrics, category_monthly_metrics, fact_transactions
WITH amounts AS (
    SELECT 'supplier' AS mart, net_obligation AS amount FROM supplier_monthly_metrics
    UNION ALL
    SELECT if(category_level = 'psc', 'category', 'group'), month_obligation
    FROM category_monthly_metrics
), totals AS (
    SELECT mart, count(amount) AS mart_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS mart_total,
        (SELECT coalesce(sum(obligation_amount), 0) FROM fact_transactions)::DECIMAL(28, 2)
            AS fact_total
    FROM (VALUES ('supplier'), ('category'), ('group')) marts(mart) LEFT JOIN amounts USING (mart)
    GROUP BY mart
)
SELECT *, (mart_total - fact_total)::DECIMAL(28, 2) AS difference,
    abs(difference) <= 0.01 AS matches
FROM totals
